SELECT category, position,
       series AS "Serie", invoice_no AS "N° Factura", invoice_label AS "Factura",
       patient_no AS "No. Paciente (Gl_docn)", entity AS "Entidad",
       objection_date AS "Fecha Objeción", response_date AS "Fecha Contestación",
       filing_date AS "Fecha Radicado", nullif(account_no, 0) AS "Cuenta de Cobro",
       status AS "Estatus", amount AS "Valor Glosa", row_type AS "Tipo de Fila",
       n_items AS "Total Items Factura", n_t1 AS "Con CC y Con FR", n_t2 AS "Con CC y Sin FR",
       n_t3 AS "Sin CC y Sin FR", n_t4 AS "Sin CC y Con FR"
FROM ${filing_report}
