(SELECT *, {{window(timestamp)}} AS slot FROM occurrences WHERE timestamp IS NOT NULL)
