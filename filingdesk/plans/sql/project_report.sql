SELECT * EXCLUDE (category, position) FROM ${filing_report}
