SELECT * RENAME (
    series AS "Serie", invoice_no AS "N° Factura", invoice_label AS "Factura",
    patient_no AS "No. Paciente (Gl_docn)", entity AS "Entidad",
    objection_date AS "Fecha Objeción", response_date AS "Fecha Contestación",
    filing_date AS "Fecha Radicado", account_no AS "Cuenta de Cobro", status AS "Estatus",
    amount AS "Valor Glosa"
)
FROM ${clean_items}
