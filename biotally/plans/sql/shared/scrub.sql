nullif(nullif(nullif(nullif(lower({{strip($1)}}), ''), 'null'), 'none'), 'nan')
