"""Reference SQL (DuckDB) for the named queries, used to test the Spark plans.

The SQL is written from the rules, one correlated subquery per lookup, so it
shares no structure with the Spark plans it checks. It runs over the input
tables registered as views under their own names.
"""

from __future__ import annotations

NUMERIC = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
INTEGER = r"^ *[+-]?[0-9]+ *$"
DEST_TYPES = "(5, 6, 7, 12, 13, 20, 28, 33)"


def _fold(x: str) -> str:
    return f"rtrim(lower({x}))"


# Aliases discovered in the feed and the full alias table after appending them.
ALIAS_CTES = f"""
alias_candidates AS (
    SELECT v AS alias, substr(v, 1, strpos(v, '~') - 1) AS unit_name
    FROM (SELECT source_location AS v FROM haul_movements
          UNION ALL SELECT dest_location FROM haul_movements) t
    WHERE v IS NOT NULL AND strpos(v, '~') > 0
),
discovered AS (
    SELECT min(alias) AS alias, min_by(unit_name, alias) AS unit_name
    FROM alias_candidates c
    WHERE NOT EXISTS (SELECT 1 FROM location_aliases a
                      WHERE {_fold('a.alias')} = {_fold('c.alias')}
                        AND {_fold('a.unit_name')} = {_fold('c.unit_name')})
      AND EXISTS (SELECT 1 FROM site_units u WHERE {_fold('u.name')} = {_fold('c.unit_name')})
    GROUP BY {_fold('c.alias')}
),
all_aliases AS (
    SELECT alias, unit_name FROM location_aliases
    UNION ALL SELECT alias, unit_name FROM discovered
),
equip_feed AS (
    SELECT equip_id, {_fold('name')} AS name_key, TRY_CAST(trim(cm.value) AS BIGINT) AS feed
    FROM (SELECT equip_id, name, unnest(comments) AS cm FROM equipment) e
    WHERE cm.comment_id = 1 AND regexp_matches(cm.value, '{INTEGER}')
),
zone_range_rows AS (
    SELECT i.item_id, s.measure_id AS start_measure_id, e.measure_id AS end_measure_id,
           i.unit_id AS operation_id, s.unit_id AS pit_id, s.quantity AS lo, e.quantity AS hi,
           (SELECT min(z.label_id) FROM measure_zones z
            WHERE z.measure_id = s.measure_id AND z.attr_id = 7) AS zone_id
    FROM range_items i
    JOIN shot_measures s ON s.item_id = i.item_id AND s.kind_id = 35
    JOIN shot_measures e ON e.item_id = i.item_id AND e.kind_id = 36
    WHERE i.type_id = 19 AND i.enabled IS NOT NULL AND i.enabled <> 0
)"""

# The whole enrichment, one column at a time, as the rules state it.
ENRICHED_CTES = ALIAS_CTES + f""",
e1 AS (
    SELECT h.*, coalesce(h.required = 1, false) AS r,
           CASE WHEN h.record_ts IS NULL THEN NULL
                WHEN hour(h.record_ts) >= 6 AND hour(h.record_ts) < 18 THEN 1 ELSE 2 END AS shift_no,
           left(string_split(h.source_location, '_')[4], 2) AS code
    FROM haul_movements h
),
e2 AS (
    SELECT e1.*,
        coalesce(CASE WHEN r THEN NULL ELSE shift_date END,
                 CAST(record_ts - INTERVAL 6 HOUR AS DATE)) AS shift_date_out,
        coalesce(CASE WHEN r THEN NULL ELSE shift_name END,
                 (SELECT min(s.name) FROM shift_types s WHERE s.shift_id = e1.shift_no)) AS shift_name_out,
        CASE WHEN r THEN shift_no END AS shift_id_out,
        CASE WHEN r THEN (SELECT min(u.unit_id) FROM all_aliases a
                          JOIN site_units u ON {_fold('u.name')} = {_fold('a.unit_name')}
                          WHERE {_fold('a.alias')} = {_fold('e1.source_location')}) END AS src_alias,
        CASE WHEN r THEN (SELECT min(u.unit_id) FROM site_units u
                          WHERE {_fold('u.name')} = {_fold('e1.source_location')}) END AS src_name,
        CASE WHEN r AND {_fold('source_site')} = 'granite creek'
             THEN (SELECT min(sm.original) FROM spotting_matrix sm
                   WHERE {_fold('sm.site')} = 'gc' AND {_fold('sm.converted')} = {_fold('e1.code')}) END AS orig,
        CASE WHEN r THEN (SELECT min(u.unit_id) FROM all_aliases a
                          JOIN site_units u ON {_fold('u.name')} = {_fold('a.unit_name')}
                          WHERE {_fold('a.alias')} = {_fold('e1.dest_location')}
                            AND u.type_id IN {DEST_TYPES}) END AS dst_alias,
        CASE WHEN r THEN (SELECT min(u.unit_id) FROM site_units u
                          WHERE {_fold('u.name')} = {_fold('e1.dest_location')}
                            AND u.type_id IN {DEST_TYPES}) END AS dst_name,
        CASE WHEN r THEN (SELECT min(f.equip_id) FROM equip_feed f
                          WHERE f.name_key = {_fold('e1.haul_name')} AND f.feed = e1.haul_feed_id) END AS haul_equip,
        CASE WHEN r THEN (SELECT min(f.equip_id) FROM equip_feed f
                          WHERE f.name_key = {_fold('e1.load_name')} AND f.feed = e1.load_feed_id) END AS load_equip,
        CASE WHEN r AND is_active = 0 THEN 6 WHEN r AND is_active = 1 THEN 1 ELSE scenario_id END AS scenario_out,
        CASE WHEN r AND source_key IS NULL THEN 'ODS Trucking ' || CAST(movement_id AS VARCHAR)
             ELSE source_key END AS source_key_out,
        CASE WHEN r AND shot IS NOT NULL AND NOT regexp_matches(shot, '{NUMERIC}') THEN NULL
             ELSE shot END AS shot_out
    FROM e1
),
e3 AS (
    SELECT e2.*,
        CASE WHEN r THEN (CASE WHEN orig IS NULL THEN NULL
                               WHEN length(code) = 0 THEN source_location
                               ELSE regexp_replace(source_location, regexp_escape(code),
                                                   replace(orig, '\\', '\\\\'), 'gi') END)
             ELSE spotted_location END AS spotted_out,
        CASE WHEN regexp_matches(left(shot_out, 5), '{INTEGER}')
             THEN TRY_CAST(trim(left(shot_out, 5)) AS BIGINT) END AS v
    FROM e2
),
e4 AS (
    SELECT e3.*,
        CASE WHEN r THEN (SELECT min(u.unit_id) FROM site_units u
                          WHERE {_fold('u.name')} = {_fold('e3.spotted_out')}) END AS src_spot,
        coalesce(dst_alias, dst_name) AS dest_out
    FROM e3
),
e5 AS (
    SELECT e4.*,
        CASE WHEN r THEN coalesce(src_alias, src_name, src_spot) ELSE source_unit_id END AS source_out
    FROM e4
),
e6 AS (
    SELECT e5.*,
        CASE WHEN r THEN (SELECT u.type_id FROM site_units u WHERE u.unit_id = e5.source_out) END AS st,
        (SELECT u.type_id FROM site_units u WHERE u.unit_id = e5.dest_out) AS dt,
        (SELECT min(t.label_id) FROM equipment e JOIN target_labels t ON {_fold('t.label')} = {_fold('e.name')}
         WHERE e.equip_id = e5.load_equip) AS load_attr,
        (SELECT min(t.label_id) FROM equipment e
         JOIN equipment_type_attrs a ON a.type_id = e.type_id AND a.attr_id = 1
         JOIN target_labels t ON t.attr_id = 7 AND {_fold('t.label')} = {_fold('a.label')}
         WHERE e.equip_id = e5.load_equip) AS class_attr,
        CASE WHEN r THEN (SELECT min(t.label_id) FROM unit_attributes ua
                          JOIN target_labels t ON {_fold('t.label')} = {_fold('ua.label')}
                           AND {_fold('t.attr_name')} = 'source category'
                          WHERE ua.unit_id = e5.source_out
                            AND {_fold('ua.attr_name')} = 'designated category') END AS source_category_out,
        (SELECT min(t.label_id) FROM unit_attributes ua
         JOIN target_labels t ON {_fold('t.label')} = {_fold('ua.label')}
          AND {_fold('t.attr_name')} = 'destination category'
         WHERE ua.unit_id = e5.dest_out AND {_fold('ua.attr_name')} = 'designated category') AS dest_category_out,
        (SELECT min(c.unit_id) FROM site_units h JOIN site_units c
           ON c.parent_id = h.parent_id AND c.type_id = 8
         WHERE h.unit_id = e5.dest_out AND h.type_id = 20) AS crusher_out,
        CASE WHEN r THEN (SELECT g.unit_id FROM site_units u
                          JOIN site_units p ON p.unit_id = u.parent_id
                          JOIN site_units g ON g.unit_id = p.parent_id
                          WHERE u.unit_id = e5.source_out) END AS src_pit,
        CASE WHEN r THEN (SELECT g.parent_id FROM site_units u
                          JOIN site_units p ON p.unit_id = u.parent_id
                          JOIN site_units g ON g.unit_id = p.parent_id
                          WHERE u.unit_id = e5.source_out) END AS src_op
    FROM e5
),
e7 AS (
    SELECT e6.*,
        CASE WHEN r AND st IN (4) AND dt IN (6, 7) THEN 1 END AS f_mining,
        CASE WHEN r AND st IN (4) AND dt IN (20) THEN 1 END AS f_direct_feed,
        CASE WHEN r AND st IN (6, 7) AND dt IN (6, 7) THEN 1 END AS f_rehandle,
        CASE WHEN r AND st IN (6, 7) AND dt IN (20) THEN 1 END AS f_reclaim,
        CASE WHEN r AND st IN (33, 41) AND dt IN (33, 41) THEN 1 END AS f_ac_rehandle,
        CASE WHEN r AND st IN (33, 41) AND dt IN (12, 13, 28) THEN 1 END AS f_ac_to_opf,
        CASE WHEN r AND v IS NOT NULL THEN
            (SELECT min(z.zone_id) FROM zone_range_rows z
             WHERE z.operation_id = e6.src_op AND z.pit_id = e6.src_pit
               AND z.lo <= e6.v AND e6.v <= z.hi) END AS zone_out,
        (SELECT t.description FROM target_labels t
         WHERE t.label_id = e6.source_category_out AND t.attr_id = 1) AS src_desc,
        source_out IS NOT NULL AND dest_out IS NOT NULL AND haul_equip IS NOT NULL
            AND shift_id_out IS NOT NULL AS core_ok
    FROM e6
),
spotted_rows AS (
    SELECT DISTINCT e.dump_id, sm.spotted,
        CASE WHEN {_fold('sm.spotted')} IN ('ws', 'su') THEN 'Waste'
             ELSE (SELECT t.description FROM target_labels t
                   WHERE t.attr_id = 1 AND {_fold('t.label')} = {_fold('sm.spotted')}
                   ORDER BY t.label_id LIMIT 1) END AS description
    FROM e3 e
    JOIN spotting_matrix sm
      ON {_fold('sm.site')} = 'gc'
     AND {_fold('sm.converted')} = {_fold("left(string_split(e.spotted_out, '_')[4], 2)")}
    WHERE e.spotted_out IS NOT NULL AND starts_with({_fold('e.source_site')}, 'granite creek')
),
spotted_category_rows AS (
    SELECT * FROM spotted_rows WHERE description IS NOT NULL
),
e8 AS (
    SELECT e7.*,
        (SELECT min(t.label_id) FROM measure_zones z
         JOIN target_labels t ON t.attr_id = 14 AND {_fold('t.label')} = {_fold('z.label')}
         WHERE z.attr_id = 7 AND z.label_id = e7.zone_out) AS zone_attr_out,
        CASE WHEN r THEN
            CASE WHEN src_desc IS NULL THEN NULL
                 ELSE coalesce(
                     (SELECT min(CASE WHEN lower(s.description) LIKE '%waste%' THEN 'Waste' ELSE 'Ore' END)
                      FROM spotted_category_rows s WHERE s.dump_id = e7.dump_id),
                     CASE WHEN lower(src_desc) LIKE '%waste%' THEN 'Waste' ELSE 'Ore' END) END
        END AS ore_waste
    FROM e7
),
e9 AS (
    SELECT e8.*,
        (SELECT min(t.label_id) FROM target_labels t
         WHERE t.attr_id = 15 AND {_fold('t.label')} = {_fold('e8.ore_waste')}) AS mapped
    FROM e8
),
enriched_all AS (
    SELECT movement_id, dump_id, record_ts, loaded_at, source_site, source_location, dest_location,
        haul_name, haul_feed_id, load_name, load_feed_id, is_active, required, shot_out AS shot,
        shift_date_out AS shift_date, shift_name_out AS shift_name, source_out AS source_unit_id,
        scenario_out AS scenario_id, source_key_out AS source_key, spotted_out AS spotted_location,
        dest_out AS dest_unit_id, haul_equip AS haul_equip_id, load_equip AS load_equip_id,
        load_attr AS load_attr_id, class_attr AS class_attr_id, shift_id_out AS shift_id,
        crusher_out AS crusher_unit_id, source_category_out AS source_category_id,
        dest_category_out AS dest_category_id, zone_out AS zone_id, zone_attr_out AS zone_attr_id,
        CASE WHEN r AND dump_id IS NOT NULL THEN
            (SELECT min(x.mapped) FROM e9 x WHERE x.r AND x.dump_id = e9.dump_id) END AS ore_waste_attr_id,
        f_mining AS is_mining, f_direct_feed AS is_direct_feed, f_rehandle AS is_rehandle,
        f_reclaim AS is_reclaim, f_ac_rehandle AS is_ac_rehandle, f_ac_to_opf AS is_ac_to_opf,
        CASE WHEN f_mining = 1 AND core_ok AND load_attr IS NOT NULL AND class_attr IS NOT NULL
             THEN 1 END AS is_valid_mining,
        CASE WHEN f_direct_feed = 1 AND core_ok AND load_attr IS NOT NULL AND class_attr IS NOT NULL
             THEN 1 END AS is_valid_direct_feed,
        CASE WHEN f_rehandle = 1 AND core_ok AND load_attr IS NOT NULL AND class_attr IS NOT NULL
             THEN 1 END AS is_valid_rehandle,
        CASE WHEN f_reclaim = 1 AND core_ok THEN 1 END AS is_valid_reclaim,
        CASE WHEN f_ac_rehandle = 1 AND core_ok THEN 1 END AS is_valid_ac_rehandle,
        CASE WHEN f_ac_to_opf = 1 AND core_ok THEN 1 END AS is_valid_ac_to_opf,
        ore_waste, src_alias, src_name, src_spot, dst_alias, dst_name
    FROM e9
),
classed AS (
    SELECT *,
        CASE WHEN is_mining = 1 THEN 'mining' WHEN is_direct_feed = 1 THEN 'direct_feed'
             WHEN is_rehandle = 1 THEN 'rehandle' WHEN is_reclaim = 1 THEN 'reclaim'
             WHEN is_ac_rehandle = 1 THEN 'ac_rehandle' WHEN is_ac_to_opf = 1 THEN 'ac_to_opf' END
            AS movement_class,
        coalesce(is_valid_mining, is_valid_direct_feed, is_valid_rehandle, is_valid_reclaim,
                 is_valid_ac_rehandle, is_valid_ac_to_opf) = 1 AS class_valid
    FROM enriched_all
)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


def _per_row(column: str) -> str:
    return _with(ENRICHED_CTES, f"SELECT movement_id, loaded_at, {column} FROM enriched_all")


ENRICHED_COLUMNS = (
    "movement_id, dump_id, record_ts, loaded_at, source_site, source_location, dest_location, "
    "haul_name, haul_feed_id, load_name, load_feed_id, is_active, required, shot, shift_date, "
    "shift_name, source_unit_id, scenario_id, source_key, spotted_location, dest_unit_id, "
    "haul_equip_id, load_equip_id, load_attr_id, class_attr_id, shift_id, crusher_unit_id, "
    "source_category_id, dest_category_id, zone_id, zone_attr_id, ore_waste_attr_id, is_mining, "
    "is_direct_feed, is_rehandle, is_reclaim, is_ac_rehandle, is_ac_to_opf, is_valid_mining, "
    "is_valid_direct_feed, is_valid_rehandle, is_valid_reclaim, is_valid_ac_rehandle, is_valid_ac_to_opf"
)

# Per-row steps of the enrichment.
SHIFT_DATE_SQL = _per_row("shift_date")
SHIFT_NAME_SQL = _per_row("shift_name")
SHIFT_ID_SQL = _per_row("shift_id")
SOURCE_BY_ALIAS_SQL = _per_row("src_alias AS source_alias_unit_id")
SOURCE_BY_NAME_SQL = _per_row("src_name AS source_name_unit_id")
SPOT_REWRITE_SQL = _per_row("spotted_location")
SOURCE_BY_SPOTTED_SQL = _per_row("src_spot AS source_spotted_unit_id")
RESOLVE_SOURCE_SQL = _per_row("source_unit_id")
DEST_BY_ALIAS_SQL = _per_row("dst_alias AS dest_alias_unit_id")
DEST_BY_NAME_SQL = _per_row("dst_name AS dest_name_unit_id")
RESOLVE_DESTINATION_SQL = _per_row("dest_unit_id")
HAUL_EQUIPMENT_SQL = _per_row("haul_equip_id")
LOAD_EQUIPMENT_SQL = _per_row("load_equip_id")
LOAD_EQUIPMENT_ATTR_SQL = _per_row("load_attr_id")
EQUIPMENT_CLASS_ATTR_SQL = _per_row("class_attr_id")
CLASSIFY_MOVEMENT_SQL = _per_row(
    "is_mining, is_direct_feed, is_rehandle, is_reclaim, is_ac_rehandle, is_ac_to_opf"
)
VALIDATE_MOVEMENT_SQL = _per_row(
    "is_valid_mining, is_valid_direct_feed, is_valid_rehandle, is_valid_reclaim, "
    "is_valid_ac_rehandle, is_valid_ac_to_opf"
)
CRUSHER_FOR_HOPPER_SQL = _per_row("crusher_unit_id")
SOURCE_CATEGORY_SQL = _per_row("source_category_id")
DEST_CATEGORY_SQL = _per_row("dest_category_id")
ASSIGN_SCENARIO_SQL = _per_row("scenario_id")
SOURCE_KEY_SQL = _per_row("source_key")
CLEAN_SHOT_SQL = _per_row("shot")
DIG_ZONE_SQL = _per_row("zone_id")
DIG_ZONE_ATTR_SQL = _per_row("zone_attr_id")
ORE_WASTE_SQL = _per_row("ore_waste")
ORE_WASTE_ATTR_SQL = _per_row("ore_waste_attr_id")
ENRICH_MOVEMENTS_SQL = _with(ENRICHED_CTES, f"SELECT {ENRICHED_COLUMNS} FROM enriched_all")

RESET_DERIVED_SQL = """
SELECT movement_id, loaded_at, required,
    CASE WHEN required = 1 THEN NULL ELSE shift_date END AS shift_date,
    CASE WHEN required = 1 THEN NULL ELSE shift_name END AS shift_name,
    CASE WHEN required = 1 THEN NULL ELSE source_unit_id END AS source_unit_id,
    CASE WHEN required = 1 THEN NULL ELSE spotted_location END AS spotted_location,
    scenario_id, source_key
FROM haul_movements
"""

DISCOVER_ALIASES_SQL = _with(ALIAS_CTES, "SELECT alias, unit_name FROM discovered")
APPEND_ALIASES_SQL = _with(ALIAS_CTES, "SELECT alias, unit_name FROM all_aliases")
ZONE_RANGES_SQL = _with(ALIAS_CTES, "SELECT * FROM zone_range_rows")
SPOTTED_CATEGORY_SQL = _with(ENRICHED_CTES, "SELECT dump_id, spotted, description FROM spotted_category_rows")

STAGE_MOVEMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT h.*, row_number() OVER (
        PARTITION BY movement_id
        ORDER BY loaded_at DESC, dump_id ASC NULLS FIRST, record_ts ASC NULLS FIRST,
                 source_site ASC NULLS FIRST, source_location ASC NULLS FIRST,
                 dest_location ASC NULLS FIRST, haul_name ASC NULLS FIRST,
                 haul_feed_id ASC NULLS FIRST, load_name ASC NULLS FIRST, load_feed_id ASC NULLS FIRST,
                 is_active ASC NULLS FIRST, required ASC NULLS FIRST, shot ASC NULLS FIRST,
                 shift_date ASC NULLS FIRST, shift_name ASC NULLS FIRST, source_unit_id ASC NULLS FIRST,
                 scenario_id ASC NULLS FIRST, source_key ASC NULLS FIRST,
                 spotted_location ASC NULLS FIRST) AS rn
    FROM haul_movements h) t
WHERE rn = 1
"""

UNIT_ANCESTORS_SQL = """
SELECT u.unit_id, g.unit_id AS pit_id, g.parent_id AS operation_id
FROM site_units u
LEFT JOIN site_units p ON p.unit_id = u.parent_id
LEFT JOIN site_units g ON g.unit_id = p.parent_id
"""

CLASS_COUNTS_BY_SHIFT_SQL = _with(ENRICHED_CTES, """
SELECT shift_date, movement_class, count(*) AS movements
FROM classed WHERE required = 1 AND movement_class IS NOT NULL
GROUP BY shift_date, movement_class
""")

VALIDITY_SUMMARY_SQL = _with(ENRICHED_CTES, """
SELECT shift_date, shift_name, movement_class, count(*) AS classified,
       count(*) FILTER (WHERE class_valid) AS valid,
       count(*) - count(*) FILTER (WHERE class_valid) AS invalid
FROM classed WHERE required = 1 AND movement_class IS NOT NULL
GROUP BY shift_date, shift_name, movement_class
""")

ORE_WASTE_BY_SHIFT_SQL = _with(ENRICHED_CTES, """
SELECT shift_date, ore_waste_attr_id, count(*) AS movements
FROM enriched_all WHERE required = 1 GROUP BY shift_date, ore_waste_attr_id
""")

RESOLUTION_RATE_BY_SITE_SQL = _with(ENRICHED_CTES, """
SELECT source_site, count(*) AS movements,
       count(source_unit_id) AS source_resolved, count(dest_unit_id) AS dest_resolved,
       count(*) FILTER (WHERE source_unit_id IS NOT NULL AND dest_unit_id IS NOT NULL) AS both_resolved,
       CAST(count(*) FILTER (WHERE source_unit_id IS NOT NULL AND dest_unit_id IS NOT NULL) AS DOUBLE)
           / count(*) AS both_share
FROM enriched_all WHERE required = 1 GROUP BY source_site
""")

UNRESOLVED_LOCATIONS_SQL = _with(ENRICHED_CTES, f"""
SELECT role, location, count(*) AS movements, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM (
    SELECT 'source' AS role, {_fold('source_location')} AS location, record_ts
    FROM enriched_all WHERE required = 1 AND source_unit_id IS NULL
    UNION ALL
    SELECT 'destination', {_fold('dest_location')}, record_ts
    FROM enriched_all WHERE required = 1 AND dest_unit_id IS NULL
) t GROUP BY role, location
""")

UNRESOLVED_EQUIPMENT_SQL = _with(ENRICHED_CTES, f"""
SELECT role, equip_name, feed_id, count(*) AS movements
FROM (
    SELECT 'haul' AS role, {_fold('haul_name')} AS equip_name, haul_feed_id AS feed_id
    FROM enriched_all WHERE required = 1 AND haul_equip_id IS NULL
    UNION ALL
    SELECT 'load', {_fold('load_name')}, load_feed_id
    FROM enriched_all WHERE required = 1 AND load_name IS NOT NULL AND load_equip_id IS NULL
) t GROUP BY role, equip_name, feed_id
""")

QUARANTINE_STATUS_SQL = _with(ENRICHED_CTES, """
SELECT movement_id, loaded_at, movement_class,
       CASE WHEN class_valid THEN 'valid' ELSE 'held' END AS status,
       CASE WHEN class_valid THEN NULL
            WHEN source_unit_id IS NULL THEN 'source'
            WHEN dest_unit_id IS NULL THEN 'destination'
            WHEN movement_class IS NULL THEN 'class'
            WHEN haul_equip_id IS NULL THEN 'truck'
            WHEN shift_id IS NULL THEN 'shift'
            WHEN movement_class IN ('mining', 'direct_feed', 'rehandle') AND load_attr_id IS NULL
                THEN 'loader_attr'
            WHEN movement_class IN ('mining', 'direct_feed', 'rehandle') AND class_attr_id IS NULL
                THEN 'class_attr'
       END AS reason
FROM classed WHERE required = 1
""")

DAILY_FLOW_MATRIX_SQL = _with(ENRICHED_CTES, """
SELECT shift_date,
       (SELECT u.type_id FROM site_units u WHERE u.unit_id = e.source_unit_id) AS source_type,
       (SELECT u.type_id FROM site_units u WHERE u.unit_id = e.dest_unit_id) AS dest_type,
       count(*) AS movements
FROM enriched_all e WHERE required = 1 GROUP BY ALL
""")

TRUCK_LOADS_PER_SHIFT_SQL = _with(ENRICHED_CTES, """
SELECT shift_date, shift_id, haul_equip_id, count(*) AS loads,
       count(DISTINCT dest_unit_id) AS destinations, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM enriched_all WHERE required = 1 AND haul_equip_id IS NOT NULL
GROUP BY shift_date, shift_id, haul_equip_id
""")

LOADER_LOADS_PER_SHIFT_SQL = _with(ENRICHED_CTES, """
SELECT shift_date, shift_id, load_equip_id, count(*) AS loads, count(DISTINCT haul_equip_id) AS trucks
FROM enriched_all WHERE required = 1 AND load_equip_id IS NOT NULL
GROUP BY shift_date, shift_id, load_equip_id
""")

STEP_AUDIT_SQL = _with(ENRICHED_CTES, """
SELECT step, in_scope, resolved, in_scope - resolved AS unresolved FROM (
    UNPIVOT (
        SELECT count(*) AS in_scope,
            count(source_unit_id) AS source_unit_id, count(dest_unit_id) AS dest_unit_id,
            count(load_equip_id) AS load_equip_id, count(load_attr_id) AS load_attr_id,
            count(haul_equip_id) AS haul_equip_id, count(class_attr_id) AS class_attr_id,
            count(shift_id) AS shift_id, count(crusher_unit_id) AS crusher_unit_id,
            count(source_category_id) AS source_category_id, count(dest_category_id) AS dest_category_id,
            count(shift_date) AS shift_date, count(shift_name) AS shift_name, count(zone_id) AS zone_id,
            count(zone_attr_id) AS zone_attr_id, count(ore_waste_attr_id) AS ore_waste_attr_id,
            count(spotted_location) AS spotted_location,
            count(is_mining) AS is_mining, count(is_direct_feed) AS is_direct_feed,
            count(is_rehandle) AS is_rehandle, count(is_reclaim) AS is_reclaim,
            count(is_ac_rehandle) AS is_ac_rehandle, count(is_ac_to_opf) AS is_ac_to_opf,
            count(is_valid_mining) AS is_valid_mining, count(is_valid_direct_feed) AS is_valid_direct_feed,
            count(is_valid_rehandle) AS is_valid_rehandle, count(is_valid_reclaim) AS is_valid_reclaim,
            count(is_valid_ac_rehandle) AS is_valid_ac_rehandle, count(is_valid_ac_to_opf) AS is_valid_ac_to_opf
        FROM enriched_all WHERE required = 1
    ) ON COLUMNS(* EXCLUDE (in_scope)) INTO NAME step VALUE resolved
) t
""")

SHIFT_KPIS_SQL = _with(ENRICHED_CTES, f"""
SELECT shift_date, shift_name, count(*) AS movements,
       count(*) FILTER (WHERE class_valid) AS valid,
       count(*) FILTER (WHERE class_valid IS NOT TRUE) AS held,
       count(*) FILTER (WHERE (SELECT min({_fold('t.label')}) FROM target_labels t
                               WHERE t.attr_id = 15 AND t.label_id = c.ore_waste_attr_id) = 'ore') AS ore_loads,
       count(*) FILTER (WHERE (SELECT min({_fold('t.label')}) FROM target_labels t
                               WHERE t.attr_id = 15 AND t.label_id = c.ore_waste_attr_id) = 'waste') AS waste_loads,
       count(DISTINCT haul_equip_id) AS trucks
FROM classed c WHERE required = 1 GROUP BY shift_date, shift_name
""")

SHOT_QUALITY_REPORT_SQL = f"""
SELECT shot_class, count(*) AS movements, count(*) FILTER (WHERE required = 1) AS required_movements
FROM (
    SELECT required, CASE
        WHEN shot IS NULL THEN 'null'
        WHEN regexp_matches(shot, '{INTEGER}') AND length(shot) <= 5 THEN 'integer'
        WHEN regexp_matches(shot, '{INTEGER}') THEN 'long_integer'
        WHEN regexp_matches(shot, '{NUMERIC}') THEN 'numeric_other'
        ELSE 'not_numeric' END AS shot_class
    FROM haul_movements
) t GROUP BY shot_class
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(record_ts AS DATE) AS record_date, count(*) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(record_ts)) / 3600000000.0 AS max_delay_hours
FROM haul_movements
WHERE record_ts IS NOT NULL AND epoch_us(loaded_at) - epoch_us(record_ts) > 86400000000
GROUP BY 1
"""

REDELIVERED_MOVEMENTS_SQL = """
SELECT movement_id, count(*) AS deliveries,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM haul_movements x WHERE x.movement_id = h.movement_id)) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM haul_movements h GROUP BY movement_id HAVING count(*) > 1
"""

DUPLICATE_UNIT_NAMES_SQL = f"""
SELECT {_fold('name')} AS name, count(*) AS units, count(DISTINCT type_id) AS types,
       min(unit_id) AS chosen_unit_id
FROM site_units GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_UNITS_SQL = """
SELECT unit_id, name, type_id, parent_id FROM site_units u
WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_units p WHERE p.unit_id = u.parent_id)
"""

HOPPER_CRUSHER_COVERAGE_SQL = """
SELECT h.unit_id AS hopper_id, h.parent_id,
       (SELECT count(*) FROM site_units c WHERE c.type_id = 8 AND c.parent_id = h.parent_id) AS crushers,
       (SELECT min(c.unit_id) FROM site_units c WHERE c.type_id = 8 AND c.parent_id = h.parent_id)
           AS chosen_crusher_id
FROM site_units h WHERE h.type_id = 20
"""

ALIAS_CONFLICTS_SQL = f"""
SELECT {_fold('a.alias')} AS alias, count(DISTINCT {_fold('a.unit_name')}) AS unit_names,
       count(DISTINCT u.unit_id) AS units_reached, min(u.unit_id) AS chosen_unit_id
FROM location_aliases a LEFT JOIN site_units u ON {_fold('u.name')} = {_fold('a.unit_name')}
GROUP BY 1 HAVING count(DISTINCT {_fold('a.unit_name')}) >= 2
"""

ALIAS_USAGE_SQL = f"""
SELECT alias, unit_name, count(*) AS copies,
    (SELECT count(*) FROM haul_movements h WHERE h.required = 1
       AND {_fold('h.source_location')} = {_fold('a.alias')}) AS source_matches,
    (SELECT count(*) FROM haul_movements h WHERE h.required = 1
       AND {_fold('h.dest_location')} = {_fold('a.alias')}) AS dest_matches,
    EXISTS (SELECT 1 FROM site_units u WHERE {_fold('u.name')} = {_fold('a.unit_name')}) AS unit_exists
FROM location_aliases a GROUP BY alias, unit_name
"""

SPOTTING_MATRIX_CHECK_SQL = f"""
SELECT site, converted, originals, chosen_original,
       EXISTS (SELECT 1 FROM spotting_matrix x WHERE {_fold('x.site')} = g.site
               AND {_fold('x.converted')} = {_fold('g.chosen_original')}) AS original_is_converted,
       null_spotted
FROM (
    SELECT {_fold('site')} AS site, {_fold('converted')} AS converted,
           count(DISTINCT original) AS originals, min(original) AS chosen_original,
           count(*) FILTER (WHERE spotted IS NULL) AS null_spotted
    FROM spotting_matrix GROUP BY 1, 2
) g
"""

OVERLAPPING_DIG_RANGES_SQL = _with(ALIAS_CTES, """
SELECT a.operation_id, a.pit_id, a.item_id AS item_a, a.start_measure_id AS start_a,
       a.end_measure_id AS end_a, b.item_id AS item_b, b.start_measure_id AS start_b,
       b.end_measure_id AS end_b, greatest(a.lo, b.lo) AS overlap_lo, least(a.hi, b.hi) AS overlap_hi,
       coalesce(a.zone_id = b.zone_id, false) AS same_zone
FROM zone_range_rows a JOIN zone_range_rows b
  ON a.operation_id = b.operation_id AND a.pit_id = b.pit_id
 AND (a.item_id, a.start_measure_id, a.end_measure_id) < (b.item_id, b.start_measure_id, b.end_measure_id)
 AND greatest(a.lo, b.lo) <= least(a.hi, b.hi)
""")

UNIT_PROFILE_SQL = f"""
SELECT u.unit_id, u.name, u.type_id, u.parent_id, g.unit_id AS pit_id, g.parent_id AS operation_id,
    (SELECT min(ua.label) FROM unit_attributes ua WHERE ua.unit_id = u.unit_id
       AND {_fold('ua.attr_name')} = 'designated category') AS category,
    (SELECT min(t.label_id) FROM unit_attributes ua JOIN target_labels t
       ON {_fold('t.label')} = {_fold('ua.label')} AND {_fold('t.attr_name')} = 'source category'
     WHERE ua.unit_id = u.unit_id AND {_fold('ua.attr_name')} = 'designated category') AS source_category_id,
    (SELECT min(t.label_id) FROM unit_attributes ua JOIN target_labels t
       ON {_fold('t.label')} = {_fold('ua.label')} AND {_fold('t.attr_name')} = 'destination category'
     WHERE ua.unit_id = u.unit_id AND {_fold('ua.attr_name')} = 'designated category') AS dest_category_id,
    CASE WHEN u.type_id = 20 THEN (SELECT min(c.unit_id) FROM site_units c
                                   WHERE c.type_id = 8 AND c.parent_id = u.parent_id) END AS crusher_unit_id
FROM site_units u
LEFT JOIN site_units p ON p.unit_id = u.parent_id
LEFT JOIN site_units g ON g.unit_id = p.parent_id
"""

EQUIPMENT_PROFILE_SQL = _with(ALIAS_CTES, f"""
SELECT e.equip_id, e.name, e.type_id,
    (SELECT min(f.feed) FROM equip_feed f WHERE f.equip_id = e.equip_id) AS feed_number,
    (SELECT min(t.label_id) FROM target_labels t WHERE {_fold('t.label')} = {_fold('e.name')}) AS load_attr_id,
    (SELECT min(t.label_id) FROM equipment_type_attrs a
     JOIN target_labels t ON t.attr_id = 7 AND {_fold('t.label')} = {_fold('a.label')}
     WHERE a.type_id = e.type_id AND a.attr_id = 1) AS class_attr_id
FROM equipment e
""")

SCAN_TABLES_SQL = """
SELECT 'haul_movements' AS table_name, (SELECT count(*) FROM haul_movements) AS row_count, 20 AS column_count
UNION ALL SELECT 'site_units', (SELECT count(*) FROM site_units), 4
UNION ALL SELECT 'location_aliases', (SELECT count(*) FROM location_aliases), 2
UNION ALL SELECT 'spotting_matrix', (SELECT count(*) FROM spotting_matrix), 4
UNION ALL SELECT 'shift_types', (SELECT count(*) FROM shift_types), 2
UNION ALL SELECT 'equipment', (SELECT count(*) FROM equipment), 4
UNION ALL SELECT 'equipment_type_attrs', (SELECT count(*) FROM equipment_type_attrs), 4
UNION ALL SELECT 'target_labels', (SELECT count(*) FROM target_labels), 5
UNION ALL SELECT 'unit_attributes', (SELECT count(*) FROM unit_attributes), 5
UNION ALL SELECT 'range_items', (SELECT count(*) FROM range_items), 4
UNION ALL SELECT 'shot_measures', (SELECT count(*) FROM shot_measures), 5
UNION ALL SELECT 'measure_zones', (SELECT count(*) FROM measure_zones), 4
"""


# The same rules over the latest delivery of each movement, or with every one of these recomputed.
STAGED_CTES = f"staged AS ({STAGE_MOVEMENTS_SQL}),\n" + ENRICHED_CTES.replace("FROM haul_movements", "FROM staged")
ALL_STAGED_CTES = STAGED_CTES.replace("SELECT * EXCLUDE (rn)", "SELECT * EXCLUDE (rn) REPLACE (1 AS required)", 1)

TRUCK_IDLE_GAPS_SQL = _with(ALL_STAGED_CTES, """
SELECT haul_equip_id, CAST(record_ts - INTERVAL 6 HOUR AS DATE) AS shift_date, count(*) AS gaps,
       sum(us) / 60000000.0 AS idle_minutes, max(us) / 60000000.0 AS longest_minutes,
       arg_min(record_ts, (-us, record_ts)) AS longest_from
FROM (SELECT haul_equip_id, record_ts, date_diff('microsecond', record_ts,
             lead(record_ts) OVER (PARTITION BY haul_equip_id ORDER BY record_ts)) AS us
      FROM enriched_all WHERE haul_equip_id IS NOT NULL AND record_ts IS NOT NULL) t
WHERE us > 3600000000 GROUP BY ALL
""")

DUMP_COMPOSITION_SQL = _with(STAGED_CTES, """
SELECT dump_id, source_unit_id, source_category_id, count(*) AS loads,
       count(*) / sum(count(*)) OVER (PARTITION BY dump_id) AS load_share, ore_waste, ore_waste_attr_id
FROM enriched_all WHERE required = 1 AND dump_id IS NOT NULL
GROUP BY dump_id, source_unit_id, source_category_id, ore_waste, ore_waste_attr_id
""")

ZONE_TONNAGE_BY_SHIFT_SQL = _with(STAGED_CTES, """
SELECT zone_id, shift_date, count(*) AS loads, count(weight) AS weighed_loads,
       CAST(sum(weight) AS DECIMAL(28, 4)) AS tonnes
FROM (SELECT e.*, (SELECT p.payload_t FROM haul_payloads p
                   WHERE p.movement_id = e.movement_id AND p.payload_t IS NOT NULL
                   ORDER BY p.weighed_at DESC, p.weighing_id DESC LIMIT 1) AS weight
      FROM enriched_all e WHERE required = 1 AND zone_id IS NOT NULL) t
GROUP BY zone_id, shift_date
""")

PEAK_TRUCKS_UNDER_WAY_SQL = _with(ALL_STAGED_CTES + f""",
trips AS (
    SELECT crusher_unit_id AS c, {_fold('haul_name')} AS truck, min(weighed_at) AS a, record_ts AS b
    FROM enriched_all JOIN haul_payloads USING (movement_id)
    WHERE crusher_unit_id IS NOT NULL AND record_ts IS NOT NULL AND haul_name IS NOT NULL
    GROUP BY movement_id, crusher_unit_id, haul_name, record_ts HAVING min(weighed_at) < record_ts
), hours AS (
    SELECT DISTINCT c, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM trips
), moments AS (
    SELECT DISTINCT h.c, hour, unnest([greatest(a, hour), least(b, hour + INTERVAL 1 HOUR)]) AS t
    FROM hours h JOIN trips t ON t.c = h.c AND a < hour + INTERVAL 1 HOUR AND b > hour
), counts AS (
    SELECT m.c, hour, t, count(DISTINCT truck) AS n
    FROM moments m LEFT JOIN trips x ON x.c = m.c AND a <= t AND b > t GROUP BY ALL
), lengths AS (
    SELECT *, coalesce(epoch_us(lead(t) OVER (PARTITION BY c, hour ORDER BY t)) - epoch_us(t), 0) AS us FROM counts
)""", """
SELECT c AS crusher_unit_id, hour, max(n) AS peak_trucks, arg_max(t, (n, -epoch_us(t))) AS peak_at, sum(n * us) / 60000000 AS truck_minutes
FROM lengths WHERE t < hour + INTERVAL 1 HOUR GROUP BY c, hour""")

TONNES_BY_SUBTREE_SQL = _with(ALL_STAGED_CTES + """,
weights AS (
    SELECT movement_id, arg_max(payload_t, (weighed_at, weighing_id)) AS payload_t FROM haul_payloads WHERE payload_t IS NOT NULL GROUP BY movement_id
), areas AS (
    SELECT * FROM (WITH RECURSIVE up(unit_id, area) AS (
        SELECT unit_id, unit_id FROM site_units
        UNION SELECT up.unit_id, u.parent_id FROM up JOIN site_units u ON u.unit_id = up.area
              JOIN site_units p ON p.unit_id = u.parent_id
    ) SELECT unit_id, area FROM up)
), touched AS (
    SELECT movement_id, shift_date, area, bool_or(side = 'out') AS gone, bool_or(side = 'in') AS come
    FROM (SELECT movement_id, shift_date, source_unit_id AS unit_id, 'out' AS side FROM enriched_all
          UNION ALL SELECT movement_id, shift_date, dest_unit_id, 'in' FROM enriched_all) JOIN areas USING (unit_id)
    GROUP BY ALL
)""", """
SELECT area AS unit_id, shift_date, CASE WHEN gone AND come THEN 'within' WHEN gone THEN 'out' ELSE 'in' END AS direction,
       count(*) AS loads, count(payload_t) AS weighed_loads, sum(payload_t)::DECIMAL(28, 4) AS tonnes
FROM touched LEFT JOIN weights USING (movement_id) GROUP BY ALL""")

DESTINATION_HOURLY_LOAD_SQL = _with(ENRICHED_CTES, """
SELECT dest_unit_id, hour(record_ts) AS hour, count(*) AS movements,
       count(*) / (SELECT count(*) FROM enriched_all x WHERE x.required = 1 AND x.record_ts IS NOT NULL
                                                       AND x.dest_unit_id = e.dest_unit_id) AS share
FROM enriched_all e WHERE required = 1 AND dest_unit_id IS NOT NULL AND record_ts IS NOT NULL
GROUP BY dest_unit_id, hour(record_ts)
""")

DIG_ZONE_COVERAGE_SQL = _with(f"{ENRICHED_CTES}, ancestors AS ({UNIT_ANCESTORS_SQL})", """
SELECT a.pit_id, count(*) AS movements, count(shot) AS with_shot, count(zone_id) AS with_zone,
       count(zone_attr_id) AS with_zone_attr
FROM enriched_all e JOIN ancestors a ON a.unit_id = e.source_unit_id
WHERE required = 1 AND a.pit_id IS NOT NULL GROUP BY a.pit_id
""")

DUMP_CONFLICTS_SQL = _with(ENRICHED_CTES, """
SELECT dump_id, count(*) AS rows, count(*) FILTER (WHERE ore_waste = 'Ore') AS ore_rows,
       count(*) FILTER (WHERE ore_waste = 'Waste') AS waste_rows,
       count(*) FILTER (WHERE ore_waste IS NULL) AS null_rows, any_value(ore_waste_attr_id) AS written_attr_id
FROM enriched_all WHERE required = 1 AND dump_id IS NOT NULL
GROUP BY dump_id HAVING count(DISTINCT ore_waste) = 2
""")

PRODUCTION_BY_PIT_SQL = _with(f"{ENRICHED_CTES}, ancestors AS ({UNIT_ANCESTORS_SQL})", """
SELECT shift_date, a.pit_id, source_category_id, count(*) AS loads,
       count(*) FILTER (WHERE coalesce(is_valid_mining, is_valid_direct_feed) = 1) AS valid_loads,
       count(*) FILTER (WHERE ore_waste_attr_id IN (SELECT label_id FROM target_labels
                                                    WHERE attr_id = 15 AND label = 'Waste')) AS waste_loads
FROM enriched_all e LEFT JOIN ancestors a ON a.unit_id = e.source_unit_id
WHERE required = 1 AND (is_mining = 1 OR is_direct_feed = 1)
GROUP BY shift_date, a.pit_id, source_category_id
""")

ROLLING_CLASS_COUNTS_SQL = _with(ENRICHED_CTES, """
SELECT shift_date, movement_class, count(*) AS movements,
       (SELECT count(*) FROM classed x WHERE x.required = 1 AND x.movement_class = c.movement_class
        AND x.shift_date BETWEEN c.shift_date - 6 AND c.shift_date) AS rolling_7d
FROM classed c WHERE required = 1 AND movement_class IS NOT NULL AND shift_date IS NOT NULL
GROUP BY shift_date, movement_class
""")

SOURCE_RESOLUTION_PATHS_SQL = _with(ENRICHED_CTES, """
SELECT source_site, CASE WHEN src_alias IS NOT NULL THEN 'alias' WHEN src_name IS NOT NULL THEN 'name'
                         WHEN src_spot IS NOT NULL THEN 'spotted' ELSE 'none' END AS path, count(*) AS movements
FROM enriched_all WHERE required = 1 GROUP BY ALL
""")

STOCKPILE_BALANCE_SQL = _with(ENRICHED_CTES + """,
daily AS (
    SELECT u.unit_id, e.shift_date, count(*) FILTER (WHERE e.dest_unit_id = u.unit_id) AS loads_in,
           count(*) FILTER (WHERE e.source_unit_id = u.unit_id) AS loads_out
    FROM site_units u JOIN enriched_all e ON u.unit_id IN (e.dest_unit_id, e.source_unit_id)
    WHERE u.type_id IN (6, 7, 33, 41) AND e.required = 1 AND e.shift_date IS NOT NULL
    GROUP BY u.unit_id, e.shift_date
)""", """
SELECT *, loads_in - loads_out AS net,
       (SELECT sum(x.loads_in - x.loads_out) FROM daily x
        WHERE x.unit_id = d.unit_id AND x.shift_date <= d.shift_date) AS running_net
FROM daily d
""")

EQUIPMENT_FEED_ID_CHECK_SQL = f"""
SELECT equip_id, feed_values, numeric_values, name_sharers,
       CASE WHEN feed_values = 0 THEN 'missing' WHEN numeric_values > 1 THEN 'multiple'
            WHEN numeric_values = 0 THEN 'non_numeric' ELSE 'ok' END AS status
FROM (SELECT e.equip_id,
             (SELECT count(*) FROM (SELECT unnest(e.comments) AS c) t WHERE c.comment_id = 1) AS feed_values,
             (SELECT count(DISTINCT TRY_CAST(trim(c.value) AS BIGINT)) FROM (SELECT unnest(e.comments) AS c) t
              WHERE c.comment_id = 1 AND regexp_matches(c.value, '{INTEGER}')) AS numeric_values,
             (SELECT count(*) FROM equipment x WHERE {_fold('x.name')} = {_fold('e.name')}) AS name_sharers
      FROM equipment e) t
"""

# Rows not flagged for recomputation, resolved as if they were, beside what they stored.
STALE_PRIOR_VALUES_SQL = _with(
    """prior AS (
    SELECT * REPLACE (1 AS required), shift_date AS was_shift_date, shift_name AS was_shift_name,
           source_unit_id AS was_source_unit_id, spotted_location AS was_spotted_location
    FROM haul_movements WHERE required IS DISTINCT FROM 1
), """ + ENRICHED_CTES.replace("FROM haul_movements h", "FROM prior h"),
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(was_{c}) AS stored,
       count(*) FILTER (WHERE was_{c} IS NOT NULL AND was_{c} IS DISTINCT FROM {fresh}) AS stale FROM e5
""" for c, fresh in (("shift_date", "shift_date_out"), ("shift_name", "shift_name_out"),
                     ("source_unit_id", "source_out"), ("spotted_location", "spotted_out"))))


def all_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "scan_tables": SCAN_TABLES_SQL,
        "stage_movements": STAGE_MOVEMENTS_SQL,
        "reset_derived": RESET_DERIVED_SQL,
        "shift_date": SHIFT_DATE_SQL,
        "shift_name": SHIFT_NAME_SQL,
        "shift_id": SHIFT_ID_SQL,
        "discover_aliases": DISCOVER_ALIASES_SQL,
        "append_aliases": APPEND_ALIASES_SQL,
        "source_by_alias": SOURCE_BY_ALIAS_SQL,
        "source_by_name": SOURCE_BY_NAME_SQL,
        "spot_rewrite": SPOT_REWRITE_SQL,
        "source_by_spotted": SOURCE_BY_SPOTTED_SQL,
        "resolve_source": RESOLVE_SOURCE_SQL,
        "dest_by_alias": DEST_BY_ALIAS_SQL,
        "dest_by_name": DEST_BY_NAME_SQL,
        "resolve_destination": RESOLVE_DESTINATION_SQL,
        "haul_equipment": HAUL_EQUIPMENT_SQL,
        "load_equipment": LOAD_EQUIPMENT_SQL,
        "load_equipment_attr": LOAD_EQUIPMENT_ATTR_SQL,
        "equipment_class_attr": EQUIPMENT_CLASS_ATTR_SQL,
        "classify_movement": CLASSIFY_MOVEMENT_SQL,
        "validate_movement": VALIDATE_MOVEMENT_SQL,
        "crusher_for_hopper": CRUSHER_FOR_HOPPER_SQL,
        "source_category": SOURCE_CATEGORY_SQL,
        "dest_category": DEST_CATEGORY_SQL,
        "assign_scenario": ASSIGN_SCENARIO_SQL,
        "source_key": SOURCE_KEY_SQL,
        "clean_shot": CLEAN_SHOT_SQL,
        "unit_ancestors": UNIT_ANCESTORS_SQL,
        "zone_ranges": ZONE_RANGES_SQL,
        "dig_zone": DIG_ZONE_SQL,
        "dig_zone_attr": DIG_ZONE_ATTR_SQL,
        "spotted_category": SPOTTED_CATEGORY_SQL,
        "ore_waste": ORE_WASTE_SQL,
        "ore_waste_attr": ORE_WASTE_ATTR_SQL,
        "enrich_movements": ENRICH_MOVEMENTS_SQL,
        "step_audit": STEP_AUDIT_SQL,
        "quarantine_status": QUARANTINE_STATUS_SQL,
        "unit_profile": UNIT_PROFILE_SQL,
        "equipment_profile": EQUIPMENT_PROFILE_SQL,
        "alias_usage": ALIAS_USAGE_SQL,
        "class_counts_by_shift": CLASS_COUNTS_BY_SHIFT_SQL,
        "validity_summary": VALIDITY_SUMMARY_SQL,
        "ore_waste_by_shift": ORE_WASTE_BY_SHIFT_SQL,
        "resolution_rate_by_site": RESOLUTION_RATE_BY_SITE_SQL,
        "unresolved_locations": UNRESOLVED_LOCATIONS_SQL,
        "unresolved_equipment": UNRESOLVED_EQUIPMENT_SQL,
        "alias_conflicts": ALIAS_CONFLICTS_SQL,
        "duplicate_unit_names": DUPLICATE_UNIT_NAMES_SQL,
        "orphan_units": ORPHAN_UNITS_SQL,
        "overlapping_dig_ranges": OVERLAPPING_DIG_RANGES_SQL,
        "hopper_crusher_coverage": HOPPER_CRUSHER_COVERAGE_SQL,
        "spotting_matrix_check": SPOTTING_MATRIX_CHECK_SQL,
        "shot_quality_report": SHOT_QUALITY_REPORT_SQL,
        "redelivered_movements": REDELIVERED_MOVEMENTS_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "daily_flow_matrix": DAILY_FLOW_MATRIX_SQL,
        "truck_loads_per_shift": TRUCK_LOADS_PER_SHIFT_SQL,
        "loader_loads_per_shift": LOADER_LOADS_PER_SHIFT_SQL,
        "shift_kpis": SHIFT_KPIS_SQL,
        "truck_idle_gaps": TRUCK_IDLE_GAPS_SQL,
        "dump_composition": DUMP_COMPOSITION_SQL,
        "zone_tonnage_by_shift": ZONE_TONNAGE_BY_SHIFT_SQL,
        "peak_trucks_under_way": PEAK_TRUCKS_UNDER_WAY_SQL,
        "tonnes_by_subtree": TONNES_BY_SUBTREE_SQL,
        "destination_hourly_load": DESTINATION_HOURLY_LOAD_SQL,
        "dig_zone_coverage": DIG_ZONE_COVERAGE_SQL,
        "dump_conflicts": DUMP_CONFLICTS_SQL,
        "production_by_pit": PRODUCTION_BY_PIT_SQL,
        "rolling_class_counts": ROLLING_CLASS_COUNTS_SQL,
        "source_resolution_paths": SOURCE_RESOLUTION_PATHS_SQL,
        "stockpile_balance": STOCKPILE_BALANCE_SQL,
        "equipment_feed_id_check": EQUIPMENT_FEED_ID_CHECK_SQL,
        "stale_prior_values": STALE_PRIOR_VALUES_SQL,
    }
