SELECT measure, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES ('temperature', 15, 35), ('humidity', 40, 80), ('voltage', 4.5, 5.5)) AS ranges(measure, low, high)
