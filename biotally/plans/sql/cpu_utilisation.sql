{{cpu_series}}
