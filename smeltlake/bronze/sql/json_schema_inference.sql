-- uses: partner_lines
WITH RECURSIVE nodes(path, value, type) AS (
    SELECT [member.key], member.value, member.type FROM partner_lines, json_each(body) AS member
    UNION ALL
    SELECT list_append(nodes.path, member.key), member.value, member.type
    FROM nodes, json_each(nodes.value) AS member
    WHERE nodes.type = 'OBJECT'
), kinds AS (
    SELECT path, CASE WHEN type = 'UBIGINT' THEN if(try_cast(value::VARCHAR AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT')
                      ELSE nullif(type, 'NULL') END AS kind
    FROM nodes
), fields AS (
    SELECT path, count(kind) AS value_count,
           CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                ELSE 'string' END AS inferred_type
    FROM kinds
    GROUP BY path
)
SELECT array_to_string(path, '.') AS field_path, inferred_type, value_count
FROM fields
WHERE NOT EXISTS (SELECT 1 FROM fields above
                  WHERE len(above.path) < len(fields.path) AND above.path = fields.path[:len(above.path)]
                    AND above.inferred_type <> 'struct')
