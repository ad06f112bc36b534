SELECT source_file, source_row, fecha_rep AS filing_date,
       CASE WHEN floor(fecha_rep) BETWEEN -693593 AND 2958465
            THEN DATE '1899-12-30' + floor(fecha_rep)::INTEGER END AS filed_on
FROM objections_numeric
