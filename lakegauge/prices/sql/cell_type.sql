-- An aggregate: the first type that fits every `cell` of a group.
CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
     WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
     WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
     WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
                   AND try_cast(cell AS DATE) IS NOT NULL) THEN 'date' END
