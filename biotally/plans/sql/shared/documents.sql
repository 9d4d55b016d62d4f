(
    -- Every message, with its payload as doc if that is a JSON object.
    SELECT *, topic AS source, try(decode(value)) AS text, {{object(text)}} AS doc
    FROM feed_messages
)
