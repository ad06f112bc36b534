-- The five categories with their audit labels and sheet names.
SELECT * FROM (VALUES
    ('T1', 'T1 (Radicadas)', 'Radicadas'),
    ('T2', 'T2 (Con CC y Sin FR)', 'Con CC y Sin FR'),
    ('T3', 'T3 (Sin CC y Sin FR)', 'Sin CC y Sin FR'),
    ('T4', 'T4 (Sin CC y Con FR)', 'Sin CC y Con FR'),
    ('T5', 'T5 (Mixtas)', 'Inconsistencias')
) names (category, label, sheet_name)
