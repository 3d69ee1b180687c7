"""Reference SQL for the batch queries, written for DuckDB over the same tables.

Each constant states what one query returns, as plain SQL over views named
after the tables (vehicle_readings, vehicle_specs, spec_updates,
landing_lines, events, customer, quality_rules).  Means are fixed to six
decimals before rounding half away from zero, so the result is the rounded
decimal mean whatever order an engine adds the doubles in.  The tests run these in
DuckDB and compare them with the Spark jobs.
"""

from autolake.plans.vehicles import POWERTRAIN_DEFAULT, POWERTRAIN_RULES

_POWERTRAIN = "CASE " + " ".join(f"WHEN {p} THEN '{label}'" for label, p in POWERTRAIN_RULES) + \
    f" ELSE '{POWERTRAIN_DEFAULT}' END"

_RECORD = ("id, marca, modello, motorizzazione, consumo_misto_wltp_l100km, consumo_elettrico_kwh100km, "
           "autonomia_elettrica_km, emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km, velocita_max_kmh, colore")

_JOINED = """
joined AS (
  SELECT r.id, r.marca, r.modello, r.motorizzazione, r.consumo_misto_wltp_l100km, r.consumo_elettrico_kwh100km,
         r.autonomia_elettrica_km, r.emissioni_co2_gkm, r.accelerazione_0_100_s, r.autonomia_km,
         r.velocita_max_kmh, r.colore, r.source_file, r.landed_at, s.potenza_cv, s.prezzo_base_eur,
         s.id IS NOT NULL AS matched
  FROM vehicle_readings r
  LEFT JOIN vehicle_specs s ON r.id = s.id AND r.marca = s.marca AND r.modello = s.modello
)"""

_SILVER = f"""
WITH {_JOINED.strip()},
silver AS (
  SELECT * EXCLUDE (matched),
         {_POWERTRAIN} AS tipo_di_alimentazione,
         COALESCE(emissioni_co2_gkm = 0, false) AS zero_emissioni,
         CASE WHEN potenza_cv <= 100 THEN 'Lenta' WHEN potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END
           AS classe_potenza,
         matched
  FROM joined WHERE id IS NOT NULL AND marca IS NOT NULL
)"""

SILVER_VEHICLES = _SILVER + """
SELECT * EXCLUDE (matched) FROM silver"""

SPEC_LOOKUP = f"WITH {_JOINED.strip()} SELECT * EXCLUDE (matched) FROM joined"

QUALITY_METRICS = f"""
WITH {_JOINED.strip()},
totals AS (
  SELECT COUNT(*) AS n_checked,
         COUNT(*) FILTER (WHERE id IS NOT NULL AND marca IS NOT NULL) AS n_passed,
         COUNT(*) FILTER (WHERE id IS NULL) AS f_id,
         COUNT(*) FILTER (WHERE marca IS NULL) AS f_marca
  FROM joined
)
SELECT 'id_valido' AS rule_name, n_checked, f_id AS n_failed, n_passed, n_checked - n_passed AS n_dropped FROM totals
UNION ALL
SELECT 'marca valida', n_checked, f_marca, n_passed, n_checked - n_passed FROM totals"""


def _report(by: str, means: str, order: str) -> str:
    return _SILVER + f"""
SELECT {by}, COUNT(*) AS n_veicoli, {means}
FROM silver GROUP BY {by} ORDER BY {order}"""


_PERF = ("CAST(ROUND(CAST(AVG(potenza_cv) AS DECIMAL(28,9)), 1) AS DOUBLE) AS potenza_media_cv, CAST(ROUND(CAST(AVG(accelerazione_0_100_s) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_0_100_s, "
         "CAST(ROUND(CAST(AVG(velocita_max_kmh) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_velocita_max, CAST(ROUND(CAST(AVG(prezzo_base_eur) AS DECIMAL(28,9)), 0) AS DOUBLE) AS media_prezzo_eur")

REPORT_BY_POWERTRAIN = _report(
    "tipo_di_alimentazione",
    "CAST(ROUND(CAST(AVG(potenza_cv) AS DECIMAL(28,9)), 1) AS DOUBLE) AS potenza_media_cv, CAST(ROUND(CAST(AVG(accelerazione_0_100_s) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_0_100_s, "
    "CAST(ROUND(CAST(AVG(prezzo_base_eur) AS DECIMAL(28,9)), 0) AS DOUBLE) AS media_prezzo_eur, CAST(ROUND(CAST(AVG(consumo_misto_wltp_l100km) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_consumo_misto, "
    "CAST(ROUND(CAST(AVG(consumo_elettrico_kwh100km) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_consumo_elettrico, CAST(ROUND(CAST(AVG(emissioni_co2_gkm) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_co2_gkm",
    "media_prezzo_eur ASC NULLS FIRST, tipo_di_alimentazione")
REPORT_BY_BRAND = _report("marca", _PERF,
                          "potenza_media_cv DESC NULLS LAST, media_velocita_max DESC NULLS LAST, marca")
REPORT_BY_POWER_CLASS = _report("classe_potenza", _PERF,
                                "potenza_media_cv DESC NULLS LAST, media_velocita_max DESC NULLS LAST, classe_potenza")
BRAND_POWERTRAIN_REPORT = _report(
    "marca, tipo_di_alimentazione",
    "CAST(ROUND(CAST(AVG(potenza_cv) AS DECIMAL(28,9)), 1) AS DOUBLE) AS potenza_media_cv, CAST(ROUND(CAST(AVG(prezzo_base_eur) AS DECIMAL(28,9)), 0) AS DOUBLE) AS media_prezzo_eur, "
    "CAST(ROUND(CAST(AVG(emissioni_co2_gkm) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_co2_gkm",
    "marca, tipo_di_alimentazione")

POWERTRAIN_POWER_MATRIX = _SILVER + """
SELECT tipo_di_alimentazione, classe_potenza, COUNT(*) AS n_veicoli FROM silver GROUP BY 1, 2"""

ZERO_EMISSION_SHARE_BY_BRAND = _SILVER + """
SELECT marca, COUNT(*) AS n_veicoli, COUNT(*) FILTER (WHERE zero_emissioni) AS n_zero_emissioni,
       COUNT(*) FILTER (WHERE zero_emissioni) / COUNT(*) AS share_zero
FROM silver GROUP BY marca ORDER BY share_zero DESC, marca"""

SPEC_MATCH_COVERAGE = _SILVER + """
SELECT marca, COUNT(*) AS n_veicoli, COUNT(*) FILTER (WHERE NOT matched) AS n_without_spec,
       COUNT(*) FILTER (WHERE NOT matched) / COUNT(*) AS share_without_spec
FROM silver GROUP BY marca"""

EMISSIONS_REPORT = f"""
SELECT {_POWERTRAIN} AS tipo_alimentazione, COUNT(*) AS n_veicoli,
       CAST(ROUND(CAST(AVG(emissioni_co2_gkm) AS DECIMAL(28,9)), 1) AS DOUBLE) AS media_co2_gkm, CAST(ROUND(CAST(AVG(accelerazione_0_100_s) AS DECIMAL(28,9)), 2) AS DOUBLE) AS media_0_100_s,
       CAST(ROUND(CAST(AVG(autonomia_km) AS DECIMAL(28,9)), 0) AS DOUBLE) AS media_autonomia_km
FROM vehicle_readings GROUP BY 1 ORDER BY media_co2_gkm ASC NULLS FIRST, tipo_alimentazione"""

POWERTRAIN_CLASS = f"""
SELECT source_file, id, consumo_misto_wltp_l100km, consumo_elettrico_kwh100km, autonomia_elettrica_km,
       motorizzazione, {_POWERTRAIN} AS tipo_di_alimentazione
FROM vehicle_readings"""

ZERO_EMISSION_FLAG = """
SELECT source_file, id, emissioni_co2_gkm, COALESCE(emissioni_co2_gkm = 0, false) AS zero_emissioni
FROM vehicle_readings"""

POWER_BAND = """
SELECT id, marca, modello, potenza_cv,
       CASE WHEN potenza_cv <= 100 THEN 'Lenta' WHEN potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END AS classe_potenza
FROM vehicle_specs"""

QUALITY_GATE = f"""
SELECT {_RECORD}, source_file, landed_at FROM vehicle_readings WHERE id IS NOT NULL AND marca IS NOT NULL"""

TABLE_ROUNDTRIP = f"SELECT {_RECORD}, source_file, landed_at FROM vehicle_readings"

RAW_ROW_COUNT = "SELECT COUNT(*) AS n_rows FROM vehicle_readings"

RAW_LISTING_BY_ID = f"SELECT {_RECORD}, source_file, landed_at FROM vehicle_readings ORDER BY id ASC NULLS FIRST"

ORPHAN_SPECS = """
SELECT s.* FROM vehicle_specs s
WHERE NOT EXISTS (SELECT 1 FROM vehicle_readings r
                  WHERE r.id = s.id AND r.marca = s.marca AND r.modello = s.modello)"""

DUPLICATE_SPEC_KEYS = """
WITH rep AS (
  SELECT id, marca, modello, COUNT(*) AS n_lines FROM vehicle_specs
  WHERE id IS NOT NULL AND marca IS NOT NULL AND modello IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
)
SELECT rep.id, rep.marca, rep.modello, rep.n_lines, COUNT(r.id) AS n_readings,
       COUNT(r.id) * (rep.n_lines - 1) AS n_extra_rows
FROM rep LEFT JOIN vehicle_readings r ON r.id = rep.id AND r.marca = rep.marca AND r.modello = rep.modello
GROUP BY 1, 2, 3, 4"""

DUPLICATE_READINGS = f"""
SELECT {_RECORD}, COUNT(*) AS n_copies, COUNT(DISTINCT source_file) AS n_files
FROM vehicle_readings GROUP BY ALL HAVING COUNT(*) >= 2"""

HYBRID_CASE_AUDIT = """
SELECT motorizzazione, COUNT(*) AS n_rows FROM vehicle_readings
WHERE translate(motorizzazione, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%hybrid%'
  AND motorizzazione NOT LIKE '%Hybrid%'
GROUP BY 1"""

QUALITY_FAILURES_BY_FILE = """
SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE id IS NULL) AS n_null_id,
       COUNT(*) FILTER (WHERE marca IS NULL) AS n_null_marca,
       COUNT(*) FILTER (WHERE id IS NULL OR marca IS NULL) AS n_dropped
FROM vehicle_readings GROUP BY 1 HAVING COUNT(*) FILTER (WHERE id IS NULL OR marca IS NULL) > 0"""

LATE_LANDING_FILES = """
WITH f AS (
  SELECT file_name, string_split(file_name, '/') AS parts, MAX(landed_at) AS landed, COUNT(*) AS n_lines
  FROM landing_lines GROUP BY file_name
), d AS (
  SELECT file_name, n_lines,
         TRY_CAST(parts[len(parts) - 3] || '-' || parts[len(parts) - 2] || '-' || parts[len(parts) - 1] AS DATE)
           AS folder_date,
         CAST(timezone('UTC', landed) AS DATE) AS landed_date
  FROM f
)
SELECT file_name, folder_date, landed_date, CAST(landed_date - folder_date AS INTEGER) AS days_late, n_lines
FROM d WHERE landed_date > folder_date"""

CURRENT_SPECS = """
WITH latest AS (
  SELECT id, marca, modello, MAX(published_at) AS published_at FROM spec_updates GROUP BY 1, 2, 3
)
SELECT u.id, u.marca, u.modello, u.potenza_cv, u.prezzo_base_eur, u.published_at
FROM spec_updates u JOIN latest l
  ON u.id IS NOT DISTINCT FROM l.id AND u.marca IS NOT DISTINCT FROM l.marca
 AND u.modello IS NOT DISTINCT FROM l.modello AND u.published_at = l.published_at
UNION ALL
SELECT s.id, s.marca, s.modello, s.potenza_cv, s.prezzo_base_eur, CAST(NULL AS TIMESTAMPTZ)
FROM vehicle_specs s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE s.id IS NOT DISTINCT FROM l.id
                  AND s.marca IS NOT DISTINCT FROM l.marca AND s.modello IS NOT DISTINCT FROM l.modello)"""

ENRICH_AS_OF_LANDING = f"""
WITH r AS (
  SELECT {_RECORD}, source_file, landed_at, row_number() OVER () AS rid
  FROM vehicle_readings WHERE id IS NOT NULL AND marca IS NOT NULL
), rev AS (
  SELECT r.rid, MAX(u.published_at) AS published_at
  FROM r JOIN spec_updates u ON r.id = u.id AND r.marca = u.marca AND r.modello = u.modello
   AND u.published_at <= r.landed_at
  GROUP BY r.rid
), lines AS (
  SELECT r.rid, u.potenza_cv, u.prezzo_base_eur, u.published_at
  FROM r JOIN rev ON r.rid = rev.rid
  JOIN spec_updates u ON r.id = u.id AND r.marca = u.marca AND r.modello = u.modello
   AND u.published_at = rev.published_at
  UNION ALL
  SELECT r.rid, s.potenza_cv, s.prezzo_base_eur, CAST(NULL AS TIMESTAMPTZ)
  FROM r JOIN vehicle_specs s ON r.id = s.id AND r.marca = s.marca AND r.modello = s.modello
  WHERE r.rid NOT IN (SELECT rid FROM rev)
)
SELECT r.* EXCLUDE (rid), l.potenza_cv, l.prezzo_base_eur, l.published_at AS spec_published_at,
       CASE WHEN l.potenza_cv <= 100 THEN 'Lenta' WHEN l.potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END
         AS classe_potenza
FROM r LEFT JOIN lines l ON r.rid = l.rid"""

_EVENTS_JOINED = """
WITH joined AS (
  SELECT e.event_id, e.ts, e.user_id, e.event_type, e.value, e.props, c.c_mktsegment, c.c_nationkey,
         c.c_custkey IS NOT NULL AS matched
  FROM events e LEFT JOIN customer c ON e.user_id = c.c_custkey
)"""

EVENT_CUSTOMER_ENRICHMENT = _EVENTS_JOINED + """
SELECT * EXCLUDE (matched) FROM joined WHERE user_id IS NOT NULL AND event_type IS NOT NULL"""

EVENT_TYPE_REPORT = _EVENTS_JOINED + """
SELECT event_type, COUNT(*) AS n_events, CAST(ROUND(CAST(AVG(value) AS DECIMAL(28,9)), 2) AS DOUBLE) AS media_value,
       COUNT(*) FILTER (WHERE NOT matched) AS n_unmatched
FROM joined WHERE user_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY event_type ORDER BY media_value ASC NULLS FIRST, event_type"""

EVENT_QUALITY_METRICS = _EVENTS_JOINED + """,
totals AS (
  SELECT COUNT(*) AS n_checked,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND event_type IS NOT NULL) AS n_passed,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS f_user,
         COUNT(*) FILTER (WHERE event_type IS NULL) AS f_type
  FROM joined
)
SELECT 'user_valido' AS rule_name, n_checked, f_user AS n_failed, n_passed, n_checked - n_passed AS n_dropped
FROM totals
UNION ALL
SELECT 'tipo valido', n_checked, f_type, n_passed, n_checked - n_passed FROM totals"""

PLAUSIBILITY_AUDIT = """
WITH f AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE NOT COALESCE(velocita_max_kmh IS NULL OR velocita_max_kmh < 400, true)) AS a,
         COUNT(*) FILTER (WHERE NOT COALESCE(NOT (consumo_elettrico_kwh100km IS NOT NULL
             AND autonomia_elettrica_km IS NOT NULL AND consumo_misto_wltp_l100km = 0), true)) AS b,
         COUNT(*) FILTER (WHERE NOT COALESCE(NOT (motorizzazione LIKE '%Plug-in%'
             AND autonomia_elettrica_km IS NULL), true)) AS c,
         COUNT(*) FILTER (WHERE NOT COALESCE(NOT (emissioni_co2_gkm = 0 AND consumo_misto_wltp_l100km > 0), true)) AS d
  FROM vehicle_readings
)
SELECT 'velocita_plausibile' AS rule_name, n AS n_checked, a AS n_flagged, a / n AS share_flagged FROM f
UNION ALL SELECT 'elettrico_senza_carburante', n, b, b / n FROM f
UNION ALL SELECT 'plugin_con_autonomia', n, c, c / n FROM f
UNION ALL SELECT 'co2_zero_solo_elettrico', n, d, d / n FROM f"""

LANDING_FILE_PROFILE = """
WITH l AS (
  SELECT file_name, landed_at, trim(line, ' \t\r\n') = '' AS blank,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
  FROM landing_lines
)
SELECT file_name, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE blank) AS n_blank,
       COUNT(*) FILTER (WHERE NOT blank AND NOT obj) AS n_malformed,
       COUNT(*) FILTER (WHERE NOT blank AND obj) AS n_records, MAX(landed_at) AS landed_at
FROM l GROUP BY file_name"""

SPEC_HISTORY = """
WITH lines AS (
  SELECT id, marca, modello, potenza_cv, prezzo_base_eur, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM vehicle_specs
  UNION ALL
  SELECT id, marca, modello, potenza_cv, prezzo_base_eur, published_at FROM spec_updates
),
versions AS (
  SELECT id, marca, modello, valid_from, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, LEAD(valid_from) OVER w AS valid_to
  FROM (SELECT DISTINCT id, marca, modello, valid_from FROM lines)
  WINDOW w AS (PARTITION BY id, marca, modello ORDER BY valid_from NULLS FIRST)
)
SELECT l.id, l.marca, l.modello, l.potenza_cv, l.prezzo_base_eur, v.version, l.valid_from, v.valid_to
FROM lines l JOIN versions v ON l.id IS NOT DISTINCT FROM v.id AND l.marca IS NOT DISTINCT FROM v.marca
  AND l.modello IS NOT DISTINCT FROM v.modello AND l.valid_from IS NOT DISTINCT FROM v.valid_from"""

# The rules table names two silver rules: an id and a brand must be given.
REJECTED_READINGS = f"""
SELECT {_RECORD}, source_file, landed_at,
       list_filter([CASE WHEN id IS NULL THEN 'id_valido' END, CASE WHEN marca IS NULL THEN 'marca valida' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM vehicle_readings WHERE id IS NULL OR marca IS NULL"""

NEAR_SPEC_MATCHES = r"""
WITH specs AS (
  SELECT DISTINCT id, marca, modello FROM vehicle_specs WHERE id IS NOT NULL AND marca IS NOT NULL AND modello IS NOT NULL
),
read AS (
  SELECT id, marca, modello, COUNT(*) AS n_readings FROM vehicle_readings r
  WHERE id IS NOT NULL AND marca IS NOT NULL AND modello IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM specs s WHERE s.id = r.id AND s.marca = r.marca AND s.modello = r.modello)
  GROUP BY ALL
)
SELECT r.id, r.marca, r.modello, s.marca AS spec_marca, s.modello AS spec_modello, r.n_readings
FROM read r JOIN specs s ON r.id = s.id
  AND lower(regexp_replace(r.marca, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.marca, '^\s+|\s+$', '', 'g'))
  AND lower(regexp_replace(r.modello, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.modello, '^\s+|\s+$', '', 'g'))"""

LATE_SPEC_BACKFILL = f"""
WITH {_JOINED.strip()},
latest AS (
  SELECT * FROM spec_updates u WHERE published_at = (
    SELECT MAX(published_at) FROM spec_updates x WHERE x.id = u.id AND x.marca = u.marca AND x.modello = u.modello)
),
filled AS (
  SELECT j.* EXCLUDE (potenza_cv, prezzo_base_eur, matched),
         CASE WHEN matched THEN j.potenza_cv ELSE l.potenza_cv END AS potenza_cv,
         CASE WHEN matched THEN j.prezzo_base_eur ELSE l.prezzo_base_eur END AS prezzo_base_eur,
         l.published_at AS spec_published_at
  FROM joined j LEFT JOIN latest l ON NOT matched AND j.id = l.id AND j.marca = l.marca AND j.modello = l.modello
  WHERE j.id IS NOT NULL AND j.marca IS NOT NULL
)
SELECT {_RECORD}, source_file, landed_at, potenza_cv, prezzo_base_eur,
       CASE WHEN potenza_cv <= 100 THEN 'Lenta' WHEN potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END AS classe_potenza,
       spec_published_at
FROM filled"""


def _most_frequent(column: str) -> str:
    return f"""(SELECT v FROM (SELECT r.id, regexp_replace({column}, '^ +| +$', '', 'g') AS v, COUNT(*) AS n FROM records r GROUP BY ALL) x
   WHERE x.id = k.id AND v IS NOT NULL ORDER BY n DESC, v LIMIT 1) AS {column}"""


def _lower_median(column: str) -> str:
    return f"""CASE WHEN 2 * COUNT({column}) >= COUNT(*)
        THEN (list_sort(list({column}) FILTER ({column} IS NOT NULL)))[(COUNT({column}) + 1) // 2] END AS {column}"""


_FIGURES = ["consumo_misto_wltp_l100km", "consumo_elettrico_kwh100km", "autonomia_elettrica_km", "emissioni_co2_gkm",
            "accelerazione_0_100_s", "autonomia_km", "velocita_max_kmh"]

VEHICLE_CATALOGUE = f"""
WITH records AS (SELECT DISTINCT {_RECORD} FROM vehicle_readings WHERE id IS NOT NULL),
figures AS (SELECT id, {", ".join(map(_lower_median, _FIGURES))}, COUNT(*) AS n_records FROM records GROUP BY id),
merged AS (SELECT k.*, {", ".join(map(_most_frequent, ["marca", "modello", "motorizzazione"]))} FROM figures k)
SELECT id, marca, modello, motorizzazione, {", ".join(_FIGURES)}, {_POWERTRAIN} AS tipo_di_alimentazione, n_records FROM merged"""

RECOVERED_READINGS = f"""
WITH named AS (SELECT id, marca, modello FROM vehicle_readings UNION SELECT id, marca, modello FROM vehicle_specs),
ids AS (SELECT marca, modello, any_value(id) AS found FROM named WHERE id IS NOT NULL GROUP BY marca, modello HAVING COUNT(DISTINCT id) = 1),
brands AS (SELECT id, any_value(marca) AS found FROM vehicle_specs WHERE marca IS NOT NULL GROUP BY id HAVING COUNT(DISTINCT marca) = 1)
SELECT r.* REPLACE (i.found AS id), 'id' AS repaired_field
FROM (SELECT {_RECORD}, source_file, landed_at FROM vehicle_readings) r JOIN ids i ON r.marca = i.marca AND r.modello = i.modello WHERE r.id IS NULL
UNION ALL
SELECT r.* REPLACE (b.found AS marca), 'marca'
FROM (SELECT {_RECORD}, source_file, landed_at FROM vehicle_readings) r JOIN brands b ON r.id = b.id WHERE r.marca IS NULL"""

WEEKLY_EMISSIONS = f"""
WITH dated AS (
  SELECT *, {_POWERTRAIN} AS tipo_di_alimentazione,
         CAST(date_trunc('week', CAST(array_to_string(string_split(source_file, '/')[-4:-2], '-') AS DATE)) AS DATE) AS week_start
  FROM vehicle_readings)
SELECT week_start, tipo_di_alimentazione, COUNT(*) AS n_readings, AVG(emissioni_co2_gkm) AS media_co2_gkm,
       COUNT(*) FILTER (CAST(landed_at AS DATE) > week_start + 6) AS n_late
FROM dated GROUP BY ALL"""
