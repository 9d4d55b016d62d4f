SELECT host, timestamp, cpu_percent FROM {{cpu_samples}}
