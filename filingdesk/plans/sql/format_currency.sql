SELECT source_file, source_row, amount,
       if(round(amount) < 0, '-$ ', '$ ') || format('{:,}', abs(round(amount))::HUGEINT) AS shown
FROM ${clean_items}
