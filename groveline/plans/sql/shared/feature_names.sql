SELECT (generate_subscripts(names, 1) - 1)::INT AS feature_no, unnest(names) AS feature
FROM (
    SELECT ['elevation', 'aspect', 'slope', 'water_dist', 'water_rise', 'road_dist',
            'shade_morning', 'shade_noon', 'shade_evening', 'fire_dist']
        || [printf('area_%d', n) FOR n IN range(1, 5)]
        || [printf('soil_%02d', n) FOR n IN range(1, 41)] AS names
)
