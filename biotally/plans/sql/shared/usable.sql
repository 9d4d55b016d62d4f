coalesce($1 NOT IN ('', 'null', 'none', 'nan'), false)
