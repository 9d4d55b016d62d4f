(
    WITH docs AS {{subscribed}}, {{fields}}
    SELECT * FROM fields
)
