SELECT series, invoice_no, patient_no, row_type, source_file, source_row,
       row_number() OVER (
           ORDER BY series NULLS FIRST, invoice_no NULLS FIRST, patient_no NULLS FIRST,
                    row_type DESC, source_file, source_row
       ) AS position
FROM ${stack_summary_detail}
