SELECT series, invoice_no, patient_no, n_t1, n_t2, n_t3, n_t4 FROM ${invoice_summary}
