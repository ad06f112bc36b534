SELECT category, count(*) AS n_rows FROM ${filing_report} GROUP BY category
