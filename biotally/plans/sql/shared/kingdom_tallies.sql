count(*) FILTER (kingdom = 'plantae') AS plant_$1,
count(*) FILTER (kingdom = 'animalia') AS animal_$1,
count(*) FILTER (kingdom = 'fungi') AS fungi_$1
