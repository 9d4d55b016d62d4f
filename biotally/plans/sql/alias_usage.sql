WITH docs AS {{subscribed}}, {{winners}}
SELECT source, field, alias, nested, count(*) AS message_count
FROM winners JOIN docs USING (message_id)
WHERE field IN ('kingdom', 'scientific_name') GROUP BY ALL
