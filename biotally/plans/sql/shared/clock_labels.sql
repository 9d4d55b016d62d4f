strftime(slot, '%H:%M') AS window_start,
strftime(slot + INTERVAL 2 MINUTE, '%H:%M') AS window_end
