coalesce({{field($1)}}, '')
