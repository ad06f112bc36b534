SELECT source_file, source_row, (count(*) FILTER (NOT deleted) OVER item)::INTEGER AS version_no,
       change_id, changed_at AS valid_from, lead(changed_at) OVER item AS valid_to,
       valid_to IS NULL AS is_current,
       gl_fecha, fc_serie, fc_docn, gl_docn, nom_terce, vr_glosa, estatus1, fecha_gl, gr_docn,
       fecha_rep
FROM ${item_events}
WINDOW item AS (PARTITION BY source_file, source_row ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY NOT deleted
