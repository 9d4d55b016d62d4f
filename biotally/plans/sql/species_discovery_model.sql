SELECT source, count(*) AS point_count, max(cumulative_records) AS record_count,
    max(cumulative_species) AS species_count,
    exp(regr_intercept(ln(cumulative_species), ln(cumulative_records))) AS coefficient,
    regr_slope(ln(cumulative_species), ln(cumulative_records)) AS exponent,
    coefficient * pow(2 * record_count, exponent) AS predicted_species
FROM {{discovery_curve(source IS NOT NULL AND scientific_name IS NOT NULL)}}
GROUP BY source HAVING count(*) >= 3
