SELECT * FROM ${project_report} WHERE row_type = 'Resumen Factura'
