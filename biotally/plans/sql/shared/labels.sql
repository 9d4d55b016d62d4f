strftime(slot, '%Y-%m-%d %H:%M:%S') AS window_start,
strftime(slot + INTERVAL 2 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end
