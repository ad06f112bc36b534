SELECT *, 'Detalle Ítem' AS row_type FROM ${clean_items}
