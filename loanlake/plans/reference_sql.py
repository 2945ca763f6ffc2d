"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

The statements run over the landed tables registered as views under their
own names (freddie_orig_lines, fannie_perf_lines, msa_county_map, ...).
They are written straight from the rules each job documents, without the
Spark-side machinery (two-level aggregation, radix selection, staging), so
agreement between the two is a real check. Jobs whose output depends on
archives, sketches or a landing folder have no entry here.
"""

from __future__ import annotations

from ..feeds import (
    DECLARED_LOAN_CONTRACT,
    DECLARED_MONTHLY_PERFORMANCE,
    FANNIE_ORIGINATION,
    FANNIE_PERFORMANCE,
    FREDDIE_ORIGINATION,
    FREDDIE_PERFORMANCE,
)

# Text rules in DuckDB form (RE2 patterns; '' when a pattern does not match).
DEC = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$'"
INT = r"'^\s*([+-]?[0-9]+)\s*$'"
YM = "'^([1-9][0-9]{3})(0[1-9]|1[0-2])$'"
MY = "'^(0[1-9]|1[0-2])/([1-9][0-9]{3})$'"
SELLER = r"'(?i)^\s*wells?[\s._-]*fargo'"


def dbl(x: str) -> str:
    v = f"TRY_CAST(regexp_extract({x}, {DEC}, 1) AS DOUBLE)"
    return f"(CASE WHEN abs({v}) < CAST('inf' AS DOUBLE) THEN {v} END)"


def integer(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, {INT}, 1) AS INTEGER)"


def dec6(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, {DEC}, 1) AS DECIMAL(18,6))"


def year_of(x: str, fmt: str) -> str:
    pattern, group = (YM, 1) if fmt == "yyyyMM" else (MY, 2)
    return f"TRY_CAST(regexp_extract({x}, {pattern}, {group}) AS INTEGER)"


def month_of(x: str, fmt: str) -> str:
    pattern, group = (YM, 2) if fmt == "yyyyMM" else (MY, 1)
    return f"TRY_CAST(regexp_extract({x}, {pattern}, {group}) AS INTEGER)"


def month_date(x: str, fmt: str) -> str:
    return f"make_date({year_of(x, fmt)}, {month_of(x, fmt)}, 1)"


def width(line: str = "line") -> str:
    return f"(length({line}) - length(replace({line}, '|', '')) + 1)"


def fields(feed, names) -> str:
    return ", ".join(f"nullif(f[{feed.index(n) + 1}], '') AS {n}" for n in names)


def accepted(feed, names, extra: str = "file_name, landed_at, line") -> str:
    return (f"SELECT {extra + ', ' if extra else ''}'{feed.agency_id}' AS agency_id, {fields(feed, names)} "
            f"FROM (SELECT *, string_split(line, '|') AS f FROM {feed.table} "
            f"WHERE {width()} = {feed.width})")


CONTRACT_FIELDS = ("loan_seq_no", "credit_score", "first_payment_date", "first_time_homebuyer_flag",
                   "original_loan_term", "original_cltv", "original_dti", "original_upb", "original_ltv",
                   "original_interest_rate", "channel", "property_state", "loan_purpose", "seller_name")
PERFORMANCE_FIELDS_FREDDIE = ("loan_seq_no", "report_period", "cur_actual_upb", "cur_deferred_upb",
                              "cur_delinquency", "cur_interest_rate", "zero_balance_code", "zero_balance_date",
                              "mon_to_maturity", "net_sale_proceeds", "loan_age")
PERFORMANCE_FIELDS_FANNIE = tuple(c for c in PERFORMANCE_FIELDS_FREDDIE if c != "cur_deferred_upb")

# Raw contract text rows of both agencies, with file name, landing time and line.
CONTRACT_TEXT = (
    f"{accepted(FREDDIE_ORIGINATION, CONTRACT_FIELDS)} UNION ALL "
    f"{accepted(FANNIE_ORIGINATION, CONTRACT_FIELDS)}"
)


def _agency_month(x: str, part) -> str:
    return f"CASE agency_id WHEN '0' THEN {part(x, 'yyyyMM')} ELSE {part(x, 'MM/yyyy')} END"


# Cleaned contract rows before imputation (credit_score is the raw score).
CONTRACT_BASE = f"""
SELECT loan_seq_no, agency_id, {integer('credit_score')} AS credit_score, first_payment_date,
  first_time_homebuyer_flag, {dbl('original_loan_term')} AS original_loan_term,
  {dbl('original_cltv')} AS original_cltv, {dbl('original_dti')} AS original_dti,
  {dbl('original_upb')} AS original_upb, {dbl('original_ltv')} AS original_ltv,
  {dbl('original_interest_rate')} AS original_interest_rate,
  CASE WHEN agency_id = '0' AND channel IN ('T', '9') THEN 'N' ELSE channel END AS channel,
  property_state, loan_purpose,
  CASE WHEN regexp_matches(seller_name, {SELLER}) THEN 'WELLS FARGO' ELSE seller_name END AS seller_name,
  {_agency_month('first_payment_date', year_of)} AS originate_year,
  {_agency_month('first_payment_date', month_of)} AS originate_month,
  CAST({_agency_month('first_payment_date', month_date)} AS TIMESTAMP) AS first_payment_date_formatted,
  file_name, landed_at, line, channel AS raw_channel, seller_name AS raw_seller
FROM ({CONTRACT_TEXT})
"""

CONTRACT_COLS = ("loan_seq_no, agency_id, credit_score, first_payment_date, first_time_homebuyer_flag, "
                 "original_loan_term, original_cltv, original_dti, original_upb, original_ltv, "
                 "original_interest_rate, channel, property_state, loan_purpose, seller_name, originate_year, "
                 "originate_month, first_payment_date_formatted")

MEDIANS = ("SELECT agency_id, CAST(quantile_disc(credit_score, 0.5) AS INTEGER) AS median_score, "
           "count(credit_score) AS scored FROM base GROUP BY agency_id")

# The published contract rows: scores filled with the agency's lower median.
CONTRACT = f"""
WITH base AS ({CONTRACT_BASE}), medians AS ({MEDIANS})
SELECT b.* REPLACE (coalesce(b.credit_score, m.median_score) AS credit_score), b.credit_score AS raw_score
FROM base b LEFT JOIN medians m USING (agency_id)
"""

PERFORMANCE_TEXT = (
    f"SELECT * FROM ({accepted(FREDDIE_PERFORMANCE, PERFORMANCE_FIELDS_FREDDIE)}) UNION ALL BY NAME "
    f"SELECT *, CAST(NULL AS VARCHAR) AS cur_deferred_upb FROM ({accepted(FANNIE_PERFORMANCE, PERFORMANCE_FIELDS_FANNIE)})"
)

PERFORMANCE = f"""
SELECT loan_seq_no, agency_id, report_period, {dbl('cur_actual_upb')} AS cur_actual_upb,
  {dbl('cur_deferred_upb')} AS cur_deferred_upb, cur_delinquency, {dbl('cur_interest_rate')} AS cur_interest_rate,
  zero_balance_code, zero_balance_date, mon_to_maturity, {dbl('net_sale_proceeds')} AS net_sale_proceeds,
  {dbl('loan_age')} AS loan_age,
  {_agency_month('report_period', year_of)} AS report_period_year,
  {_agency_month('report_period', month_of)} AS report_period_month,
  file_name, landed_at, line
FROM ({PERFORMANCE_TEXT})
"""

PERFORMANCE_COLS = ("loan_seq_no, agency_id, report_period, cur_actual_upb, cur_deferred_upb, cur_delinquency, "
                    "cur_interest_rate, zero_balance_code, zero_balance_date, mon_to_maturity, net_sale_proceeds, "
                    "loan_age, report_period_year, report_period_month")


def _mean(x: str) -> str:
    return f"CASE WHEN count({x}) > 0 THEN CAST(sum(CAST({x} AS DECIMAL(38,10))) AS DOUBLE) / count({x}) END"


def _rate_summary(keys: str, source: str = "base") -> str:
    return (f"WITH base AS ({CONTRACT_BASE}) SELECT {keys}, {_mean('original_interest_rate')} AS avg_interest_rate, "
            f"count(original_interest_rate) AS loan_count FROM {source} GROUP BY {keys}")


def _release_index(feed_agency: str) -> str:
    freddie = ("(TRY_CAST(regexp_extract(file_name, 'Q([1-4])([0-9]{4})', 2) AS INTEGER) * 4 + "
               "TRY_CAST(regexp_extract(file_name, 'Q([1-4])([0-9]{4})', 1) AS INTEGER) - 1)")
    fannie = ("(TRY_CAST(regexp_extract(file_name, '([0-9]{4})Q([1-4])', 1) AS INTEGER) * 4 + "
              "TRY_CAST(regexp_extract(file_name, '([0-9]{4})Q([1-4])', 2) AS INTEGER) - 1)")
    return freddie if feed_agency == "0" else fannie


AVG_RATE_BY_YEAR_SQL = _rate_summary("originate_year")
AVG_RATE_BY_YEAR_AGENCY_SQL = _rate_summary("agency_id, originate_year")
RATE_BY_STATE_YEAR_SQL = _rate_summary("property_state, originate_year")

AVG_RATE_BY_QUARTER_RANGE_SQL = f"""
WITH base AS ({CONTRACT_BASE}),
ranged AS (SELECT * FROM base WHERE CASE agency_id WHEN '0' THEN {_release_index('0')} ELSE {_release_index('1')} END
           BETWEEN 2005 * 4 AND 2006 * 4 + 3)
SELECT originate_year, {_mean('original_interest_rate')} AS avg_interest_rate,
  count(original_interest_rate) AS loan_count FROM ranged GROUP BY originate_year
"""

RATE_SERIES_SQL = (f"SELECT originate_year, avg_interest_rate FROM ({AVG_RATE_BY_YEAR_SQL}) "
                   "ORDER BY originate_year ASC NULLS LAST")

SELLER_SHARE_BY_YEAR_SQL = f"""
WITH base AS ({CONTRACT_BASE}),
g AS (SELECT originate_year, seller_name, count(*) AS loans,
        CAST(sum(CAST(original_upb AS DECIMAL(38,10))) AS DOUBLE) AS upb FROM base GROUP BY ALL)
SELECT originate_year, seller_name, loans, upb,
  loans / sum(loans) OVER (PARTITION BY originate_year) AS loan_share FROM g
"""

CHANNEL_MIX_BY_YEAR_SQL = f"""
WITH base AS ({CONTRACT_BASE}),
g AS (SELECT agency_id, originate_year, channel, count(*) AS loans FROM base GROUP BY ALL)
SELECT agency_id, originate_year, channel, loans,
  loans / sum(loans) OVER (PARTITION BY agency_id, originate_year) AS share FROM g
"""

ORIGINAL_UPB_BY_STATE_YEAR_SQL = f"""
WITH base AS ({CONTRACT_BASE})
SELECT agency_id, property_state, originate_year, count(*) AS loans,
  CAST(sum(CAST(original_upb AS DECIMAL(38,10))) AS DOUBLE) AS total_upb, {_mean('original_upb')} AS avg_upb
FROM base GROUP BY ALL
"""

MEDIAN_CREDIT_SCORE_BY_YEAR_SQL = f"""
WITH base AS ({CONTRACT_BASE})
SELECT agency_id, originate_year, CAST(quantile_disc(credit_score, 0.5) AS INTEGER) AS median_score,
  count(credit_score) AS scored FROM base GROUP BY ALL
"""

MEDIAN_CREDIT_SCORE_SQL = (f"WITH base AS ({CONTRACT_BASE}), m AS ({MEDIANS}) "
                           "SELECT a.agency_id, m.median_score, coalesce(m.scored, 0) AS scored "
                           "FROM (VALUES ('0'), ('1')) a(agency_id) LEFT JOIN m USING (agency_id)")

IMPUTE_CREDIT_SCORE_SQL = (f"SELECT loan_seq_no, agency_id, raw_score, credit_score, raw_score IS NULL AS imputed "
                           f"FROM ({CONTRACT})")

BUILD_LOAN_CONTRACT_SQL = f"SELECT {CONTRACT_COLS} FROM ({CONTRACT})"
UNIFY_FREDDIE_ORIGINATION_SQL = f"SELECT {CONTRACT_COLS} FROM ({CONTRACT}) WHERE agency_id = '0'"
UNIFY_FANNIE_ORIGINATION_SQL = f"SELECT {CONTRACT_COLS} FROM ({CONTRACT}) WHERE agency_id = '1'"

PROJECT_CONTRACT_SQL = f"""
SELECT loan_seq_no, agency_id, credit_score, first_payment_date, first_time_homebuyer_flag, original_loan_term,
  original_cltv, original_dti, original_upb, original_ltv, original_interest_rate, channel, property_state,
  loan_purpose, seller_name FROM ({CONTRACT_TEXT})
"""

CAST_CONTRACT_SQL = f"""
SELECT loan_seq_no, agency_id, credit_score, first_payment_date, first_time_homebuyer_flag,
  {dbl('original_loan_term')} AS original_loan_term, {dbl('original_cltv')} AS original_cltv,
  {dbl('original_dti')} AS original_dti, {dbl('original_upb')} AS original_upb, {dbl('original_ltv')} AS original_ltv,
  {dbl('original_interest_rate')} AS original_interest_rate, channel, property_state, loan_purpose, seller_name
FROM ({CONTRACT_TEXT})
"""

TAG_AGENCY_SQL = f"SELECT loan_seq_no, file_name, agency_id FROM ({CONTRACT_TEXT})"
RECODE_CHANNEL_SQL = (f"WITH base AS ({CONTRACT_BASE}) SELECT loan_seq_no, agency_id, raw_channel, channel "
                      "FROM base")
CANONICAL_SELLER_SQL = (f"WITH base AS ({CONTRACT_BASE}) SELECT loan_seq_no, agency_id, raw_seller, seller_name "
                        "FROM base")
ORIGINATION_YEAR_MONTH_SQL = (f"WITH base AS ({CONTRACT_BASE}) SELECT loan_seq_no, agency_id, first_payment_date, "
                              "originate_year, originate_month FROM base")
FIRST_PAYMENT_TIMESTAMP_SQL = (f"WITH base AS ({CONTRACT_BASE}) SELECT loan_seq_no, agency_id, first_payment_date, "
                               "first_payment_date_formatted FROM base")


def _load(feed) -> str:
    return (f"SELECT file_name, {fields(feed, feed.layout)} FROM (SELECT *, string_split(line, '|') AS f "
            f"FROM {feed.table} WHERE {width()} = {feed.width})")


LOAD_FREDDIE_ORIGINATION_SQL = _load(FREDDIE_ORIGINATION)
LOAD_FANNIE_ORIGINATION_SQL = _load(FANNIE_ORIGINATION)
LOAD_FREDDIE_PERFORMANCE_SQL = _load(FREDDIE_PERFORMANCE)
LOAD_FANNIE_PERFORMANCE_SQL = _load(FANNIE_PERFORMANCE)

SCAN_DELIMITED_SQL = "SELECT file_name, string_split(line, '|') AS fields FROM fannie_acq_lines"


def _typed_sql(feed, name: str, kind: str) -> str:
    x = name
    if kind == "string":
        return x
    if kind == "date":
        return month_date(x, feed.month_format)
    if kind == "int":
        return integer(x)
    return dec6(x)


CONFORM_LOAN_CONTRACT_SQL = " UNION ALL ".join(
    "SELECT " + ", ".join(
        (f"'{feed.agency_id}' AS agency_id" if name == "agency_id" else f"{_typed_sql(feed, name, kind)} AS {name}")
        for name, kind in DECLARED_LOAN_CONTRACT
    ) + f" FROM ({_load(feed)})"
    for feed in (FREDDIE_ORIGINATION, FANNIE_ORIGINATION)
)

CONFORM_MONTHLY_PERFORMANCE_SQL = "SELECT " + ", ".join(
    f"{_typed_sql(FANNIE_PERFORMANCE, name, kind)} AS {name}" for name, kind in DECLARED_MONTHLY_PERFORMANCE
) + f" FROM ({_load(FANNIE_PERFORMANCE)})"

CONFORM_MSA_MAPPING_SQL = f"""
SELECT {integer('cbsa_code')} AS cbsa_code, {integer('msad_code')} AS msad_code, {integer('csa_code')} AS csa_code,
  cbsa_name, msa_type, msad_name, state, {integer('state_fips')} AS state_fips,
  {integer('county_fips')} AS county_fips, county_type, state_abbreviation FROM msa_county_map
"""

BUILD_LOAN_PERFORMANCE_SQL = f"SELECT {PERFORMANCE_COLS} FROM ({PERFORMANCE})"

PROJECT_PERFORMANCE_SQL = f"""
SELECT loan_seq_no, agency_id, report_period, cur_actual_upb, cur_deferred_upb, cur_delinquency, cur_interest_rate,
  zero_balance_code, zero_balance_date, mon_to_maturity, net_sale_proceeds, loan_age FROM ({PERFORMANCE_TEXT})
"""

CAST_PERFORMANCE_SQL = (f"SELECT loan_seq_no, agency_id, report_period, cur_actual_upb, cur_deferred_upb, "
                        "cur_delinquency, cur_interest_rate, zero_balance_code, zero_balance_date, mon_to_maturity, "
                        f"net_sale_proceeds, loan_age FROM ({PERFORMANCE})")


def _report_period(feed) -> str:
    return (f"SELECT loan_seq_no, report_period, {year_of('report_period', feed.month_format)} AS report_period_year, "
            f"{month_of('report_period', feed.month_format)} AS report_period_month "
            f"FROM ({accepted(feed, ('loan_seq_no', 'report_period'))})")


FREDDIE_REPORT_PERIOD_SQL = _report_period(FREDDIE_PERFORMANCE)
FANNIE_REPORT_PERIOD_SQL = _report_period(FANNIE_PERFORMANCE)

DELINQUENT = f"coalesce({integer('cur_delinquency')} >= 1, false)"

OUTSTANDING_BALANCE_BY_MONTH_SQL = f"""
SELECT agency_id, report_period_year, report_period_month, count(DISTINCT loan_seq_no) AS loans, count(*) AS rows,
  CAST(sum(CAST(cur_actual_upb AS DECIMAL(38,10))) AS DOUBLE) AS total_upb
FROM ({PERFORMANCE}) GROUP BY ALL
"""

DELINQUENCY_RATE_BY_MONTH_SQL = f"""
SELECT agency_id, report_period_year, report_period_month, count(DISTINCT loan_seq_no) AS loans,
  count(DISTINCT CASE WHEN {DELINQUENT} THEN loan_seq_no END) AS delinquent_loans,
  count(DISTINCT CASE WHEN {DELINQUENT} THEN loan_seq_no END) / count(DISTINCT loan_seq_no) AS rate
FROM ({PERFORMANCE}) GROUP BY ALL
"""

_FANNIE_PERF_EXTRA = (f"SELECT p.*, nullif(string_split(p.line, '|')[3], '') AS servicer_name, "
                      f"nullif(string_split(p.line, '|')[10], '') AS msa FROM ({PERFORMANCE}) p WHERE agency_id = '1'")

SERVICER_BALANCE_BY_MONTH_SQL = f"""
SELECT servicer_name, report_period_year, report_period_month, count(DISTINCT loan_seq_no) AS loans,
  CAST(sum(CAST(cur_actual_upb AS DECIMAL(38,10))) AS DOUBLE) AS total_upb
FROM ({_FANNIE_PERF_EXTRA}) GROUP BY ALL
"""

TRIMMED_CODE = r"nullif(regexp_replace(zero_balance_code, '^\s+|\s+$', '', 'g'), '')"

TERMINATED_LOANS_BY_YEAR_SQL = f"""
SELECT agency_id, {TRIMMED_CODE} AS zero_balance_code,
  {_agency_month('zero_balance_date', year_of)} AS zero_year, count(DISTINCT loan_seq_no) AS loans
FROM ({PERFORMANCE}) WHERE {TRIMMED_CODE} IS NOT NULL GROUP BY ALL
"""

LATEST_LOAN_STATUS_SQL = f"""
SELECT agency_id, loan_seq_no, report_period_year AS last_year, report_period_month AS last_month,
  cur_actual_upb, cur_delinquency, zero_balance_code, landed_at
FROM ({PERFORMANCE}) WHERE report_period_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agency_id, loan_seq_no ORDER BY report_period_year DESC,
  report_period_month DESC, landed_at DESC, encode(line) DESC) = 1
"""

LOAN_HISTORY_SUMMARY_SQL = f"""
WITH p AS (SELECT agency_id, loan_seq_no, make_date(report_period_year, report_period_month, 1) AS month,
             {integer('cur_delinquency')} AS level, {TRIMMED_CODE} AS code
           FROM ({PERFORMANCE}) WHERE report_period_year IS NOT NULL),
ended AS (SELECT agency_id, loan_seq_no, code FROM p WHERE code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY agency_id, loan_seq_no ORDER BY month DESC, code DESC) = 1)
SELECT agency_id, loan_seq_no, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months,
  max(level) AS worst_delinquency, any_value(e.code) AS ended_code
FROM p LEFT JOIN ended e USING (agency_id, loan_seq_no) GROUP BY agency_id, loan_seq_no
"""

LOAN_MATURITY_SQL = f"""
WITH fm AS (
  SELECT loan_seq_no, {month_date('maturity_date', 'MM/yyyy')} AS m, {month_date('report_period', 'MM/yyyy')} AS r
  FROM ({accepted(FANNIE_PERFORMANCE, ('loan_seq_no', 'report_period', 'maturity_date'))})
  WHERE {month_date('maturity_date', 'MM/yyyy')} IS NOT NULL AND {month_date('report_period', 'MM/yyyy')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_seq_no ORDER BY r DESC, m DESC) = 1)
SELECT loan_seq_no, agency_id, {month_date('first_payment_date', 'yyyyMM')} AS first_payment_date,
  {month_date('maturity_date', 'yyyyMM')} AS maturity_date
FROM ({accepted(FREDDIE_ORIGINATION, ('loan_seq_no', 'first_payment_date', 'maturity_date'))})
UNION ALL
SELECT o.loan_seq_no, o.agency_id, {month_date('o.first_payment_date', 'MM/yyyy')} AS first_payment_date, fm.m
FROM ({accepted(FANNIE_ORIGINATION, ('loan_seq_no', 'first_payment_date'))}) o LEFT JOIN fm USING (loan_seq_no)
"""

LOAN_MONTH_ENRICHED_SQL = f"""
SELECT p.agency_id, p.loan_seq_no, p.report_period_year, p.report_period_month, p.cur_actual_upb, p.cur_delinquency,
  c.originate_year, c.original_interest_rate, c.credit_score, c.property_state, c.seller_name
FROM ({PERFORMANCE}) p LEFT JOIN ({CONTRACT}) c ON p.agency_id = c.agency_id AND p.loan_seq_no = c.loan_seq_no
"""

VINTAGE_TERMINATION_RATES_SQL = f"""
WITH v AS (SELECT DISTINCT agency_id, loan_seq_no, originate_year FROM ({CONTRACT_BASE})
           WHERE loan_seq_no IS NOT NULL),
o AS (SELECT agency_id, originate_year, count(*) AS originated FROM v GROUP BY ALL),
e AS (SELECT DISTINCT agency_id, loan_seq_no, {TRIMMED_CODE} AS zero_balance_code FROM ({PERFORMANCE})
      WHERE {TRIMMED_CODE} IS NOT NULL AND loan_seq_no IS NOT NULL),
j AS (SELECT v.agency_id, v.originate_year, e.zero_balance_code, count(*) AS ended
      FROM v JOIN e USING (agency_id, loan_seq_no) GROUP BY ALL)
SELECT j.agency_id, j.originate_year, j.zero_balance_code, o.originated, j.ended, j.ended / o.originated AS rate
FROM j JOIN o ON j.agency_id = o.agency_id AND j.originate_year IS NOT DISTINCT FROM o.originate_year
"""

METRO_NAMES = (f"SELECT {integer('cbsa_code')} AS code, min(cbsa_name) AS cbsa_name, min(msa_type) AS msa_type "
               f"FROM msa_county_map WHERE {integer('cbsa_code')} IS NOT NULL GROUP BY 1")

DELINQUENCY_BY_METRO_SQL = f"""
WITH r AS (SELECT {integer('msa')} AS cbsa_code, report_period_year, {DELINQUENT} AS late FROM ({_FANNIE_PERF_EXTRA})),
g AS (SELECT cbsa_code, report_period_year, count(*) AS rows, CAST(sum(CAST(late AS INTEGER)) AS BIGINT) AS delinquent_rows
      FROM r GROUP BY ALL)
SELECT g.cbsa_code, g.report_period_year, n.cbsa_name, g.rows, g.delinquent_rows
FROM g LEFT JOIN ({METRO_NAMES}) n ON g.cbsa_code = n.code
"""

MSA_ENRICHED_CONTRACTS_SQL = f"""
SELECT o.loan_seq_no, o.msa, n.cbsa_name, n.msa_type
FROM ({accepted(FREDDIE_ORIGINATION, ('loan_seq_no', 'msa'))}) o
LEFT JOIN ({METRO_NAMES}) n ON {integer('o.msa')} = n.code
"""

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{feed.table}' AS feed, {feed.width} AS expected, file_name, landed_at, line, "
    f"{feed.index('loan_seq_no') + 1} AS id_pos FROM {feed.table}"
    for feed in (FREDDIE_ORIGINATION, FREDDIE_PERFORMANCE, FANNIE_ORIGINATION, FANNIE_PERFORMANCE)
)

BIND_LAYOUT_SQL = f"""
SELECT feed, file_name, count(*) AS lines, count(*) FILTER (WHERE {width()} = expected) AS accepted,
  count(*) FILTER (WHERE {width()} <> expected) AS rejected
FROM ({_ALL_LINES}) GROUP BY feed, file_name
"""

QUARANTINE_MALFORMED_LINES_SQL = (f"SELECT feed, file_name, line, CAST({width()} AS INTEGER) AS width, "
                                  f"CAST(expected AS INTEGER) AS expected FROM ({_ALL_LINES}) "
                                  f"WHERE {width()} <> expected")

RELEASE_INVENTORY_SQL = f"""
SELECT feed, file_name, max(landed_at) AS landed_at, count(*) AS lines,
  count(*) FILTER (WHERE {width()} = expected) AS accepted,
  count(DISTINCT CASE WHEN {width()} = expected THEN nullif(string_split(line, '|')[id_pos], '') END) AS loans
FROM ({_ALL_LINES}) GROUP BY feed, file_name
"""

SCAN_QUARTER_RANGE_SQL = f"""
WITH t AS (
  SELECT feed, file_name, line,
    CASE WHEN feed LIKE 'freddie%' THEN TRY_CAST(regexp_extract(file_name, 'Q([1-4])([0-9]{{4}})', 2) AS INTEGER)
         ELSE TRY_CAST(regexp_extract(file_name, '([0-9]{{4}})Q([1-4])', 1) AS INTEGER) END AS release_year,
    CASE WHEN feed LIKE 'freddie%' THEN TRY_CAST(regexp_extract(file_name, 'Q([1-4])([0-9]{{4}})', 1) AS INTEGER)
         ELSE TRY_CAST(regexp_extract(file_name, '([0-9]{{4}})Q([1-4])', 2) AS INTEGER) END AS release_quarter
  FROM ({_ALL_LINES}))
SELECT feed, file_name, release_year, release_quarter, line FROM t
WHERE release_year * 4 + release_quarter - 1 BETWEEN 2005 * 4 AND 2006 * 4 + 3
"""

_ORIG_KEYS = (f"SELECT agency_id, loan_seq_no, file_name, line FROM ({accepted(FREDDIE_ORIGINATION, ('loan_seq_no',))}) "
              f"UNION ALL SELECT agency_id, loan_seq_no, file_name, line "
              f"FROM ({accepted(FANNIE_ORIGINATION, ('loan_seq_no',))})")
_PERF_KEYS = (f"SELECT agency_id, loan_seq_no, report_period, file_name, line "
              f"FROM ({accepted(FREDDIE_PERFORMANCE, ('loan_seq_no', 'report_period'))}) UNION ALL "
              f"SELECT agency_id, loan_seq_no, report_period, file_name, line "
              f"FROM ({accepted(FANNIE_PERFORMANCE, ('loan_seq_no', 'report_period'))})")

DUPLICATE_KEY_AUDIT_SQL = (f"SELECT agency_id, loan_seq_no, count(*) AS copies, count(DISTINCT line) AS distinct_lines, "
                           f"count(DISTINCT file_name) AS files FROM ({_ORIG_KEYS}) GROUP BY ALL HAVING count(*) >= 2")

DUPLICATE_MONTH_AUDIT_SQL = (f"SELECT agency_id, loan_seq_no, report_period, count(*) AS copies, "
                             f"count(DISTINCT line) AS distinct_lines, "
                             f"count(*) FILTER (WHERE file_name LIKE '%\\_r2.txt' ESCAPE '\\') AS late_copies "
                             f"FROM ({_PERF_KEYS}) GROUP BY ALL HAVING count(*) >= 2")

ORPHAN_LOAN_AUDIT_SQL = f"""
WITH o AS (SELECT agency_id, loan_seq_no, count(*) AS n FROM ({_ORIG_KEYS}) WHERE loan_seq_no IS NOT NULL GROUP BY ALL),
p AS (SELECT agency_id, loan_seq_no, count(*) AS n FROM ({_PERF_KEYS}) WHERE loan_seq_no IS NOT NULL GROUP BY ALL)
SELECT o.agency_id, o.loan_seq_no, 'no_performance' AS side, o.n AS rows FROM o ANTI JOIN p USING (agency_id, loan_seq_no)
UNION ALL
SELECT p.agency_id, p.loan_seq_no, 'no_contract' AS side, p.n AS rows FROM p ANTI JOIN o USING (agency_id, loan_seq_no)
"""

# The exact distinct count an estimate is checked against (not an entry: an estimate has no fixed value).
DISTINCT_LOANS_BY_YEAR_SQL = (f"WITH base AS ({CONTRACT_BASE}) SELECT agency_id, originate_year, "
                              "count(DISTINCT loan_seq_no) AS loans FROM base GROUP BY ALL")

WRITE_DECLARED_TABLE_SQL = (f"SELECT originate_year, CAST(avg_interest_rate AS DECIMAL(18,6)) AS avg_interest_rate, "
                            f"CAST(loan_count AS DECIMAL(18,6)) AS loan_count FROM ({AVG_RATE_BY_YEAR_SQL})")

PUBLISH_DECLARED_TABLES_SQL = f"""
SELECT 'loan_contract' AS table_name, count(*) AS row_count FROM ({CONFORM_LOAN_CONTRACT_SQL})
UNION ALL SELECT 'monthly_performance', count(*) FROM ({CONFORM_MONTHLY_PERFORMANCE_SQL})
UNION ALL SELECT 'raw_msa_county_mappings', count(*) FROM msa_county_map
"""


LOAN_AGE_DELINQUENCY_CURVE_SQL = f"""
WITH p AS (SELECT agency_id, loan_seq_no, CAST(loan_age AS INTEGER) AS loan_age,
             max(CAST(coalesce({integer('cur_delinquency')} >= 2, false) AS INTEGER)) AS late
           FROM ({PERFORMANCE}) WHERE loan_seq_no IS NOT NULL AND loan_age IS NOT NULL AND loan_age = floor(loan_age)
           GROUP BY ALL),
v AS (SELECT DISTINCT agency_id, loan_seq_no, originate_year FROM ({CONTRACT_BASE}) WHERE loan_seq_no IS NOT NULL)
SELECT agency_id, originate_year, loan_age, count(*) AS loans, CAST(sum(late) AS BIGINT) AS delinquent_60_loans,
  sum(late) / count(*) AS rate
FROM p JOIN v USING (agency_id, loan_seq_no) GROUP BY agency_id, originate_year, loan_age
"""

SERVICER_TRANSFER_AUDIT_SQL = f"""
WITH m AS (
  SELECT loan_seq_no, make_date(report_period_year, report_period_month, 1) AS month, servicer_name
  FROM ({_FANNIE_PERF_EXTRA})
  WHERE report_period_year IS NOT NULL AND servicer_name IS NOT NULL AND loan_seq_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_seq_no, make_date(report_period_year, report_period_month, 1)
                             ORDER BY landed_at DESC, encode(line) DESC) = 1),
l AS (SELECT *, lag(servicer_name) OVER (PARTITION BY loan_seq_no ORDER BY month) AS from_servicer FROM m)
SELECT loan_seq_no, CAST(year(month) AS INTEGER) AS transfer_year, CAST(month(month) AS INTEGER) AS transfer_month,
  from_servicer, servicer_name AS to_servicer
FROM l WHERE from_servicer IS NOT NULL AND from_servicer <> servicer_name
"""

# One row per loan and valid month: the line landed last, then the greatest line; code is the trimmed zero-balance code.
LATEST_MONTHS = f"""
SELECT *, report_period_year * 12 + report_period_month AS month, {TRIMMED_CODE} AS code
FROM ({PERFORMANCE}) WHERE report_period_year IS NOT NULL AND loan_seq_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agency_id, loan_seq_no, report_period_year, report_period_month
                           ORDER BY landed_at DESC, encode(line) DESC) = 1
"""


def _raw(position: int) -> str:
    """A raw field of a line by position from 0."""
    return f"nullif(string_split(line, '|')[{position + 1}], '')"


DELINQUENCY_ROLL_RATES_SQL = rf"""
WITH s AS (SELECT agency_id, loan_seq_no, month, report_period_year,
             CASE WHEN code IS NOT NULL THEN 'ended' ELSE regexp_replace(
               nullif(regexp_replace(cur_delinquency, '^\s+|\s+$', '', 'g'), ''), '^0+([0-9]+)$', '\1') END AS state
           FROM ({LATEST_MONTHS})),
t AS (SELECT b.agency_id, b.report_period_year, a.state AS from_state, b.state AS to_state, count(*) AS transitions
      FROM s a JOIN s b ON a.agency_id = b.agency_id AND a.loan_seq_no = b.loan_seq_no AND b.month = a.month + 1 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY agency_id, report_period_year, from_state) AS share FROM t
"""

VINTAGE_PREPAYMENT_SPEED_SQL = f"""
WITH m AS (SELECT agency_id, loan_seq_no, month, report_period_year, report_period_month, code,
             CASE WHEN code IS NOT NULL THEN 0 ELSE cur_actual_upb END AS b, cur_interest_rate / 1200 AS i,
             {dbl('mon_to_maturity')} AS n FROM ({LATEST_MONTHS})),
p AS (SELECT y.*, CASE WHEN x.i = 0 THEN x.b - x.b / x.n
                       ELSE x.b * (1 + x.i) - x.b * x.i / (1 - pow(1 + x.i, -x.n)) END AS scheduled
      FROM m x JOIN m y ON x.agency_id = y.agency_id AND x.loan_seq_no = y.loan_seq_no AND y.month = x.month + 1
      WHERE x.b > 0 AND x.i >= 0 AND x.n > 1 AND y.b IS NOT NULL),
v AS (SELECT agency_id, loan_seq_no, min(originate_year) AS originate_year FROM ({CONTRACT_BASE}) GROUP BY ALL),
g AS (SELECT p.agency_id, originate_year, report_period_year, report_period_month, count(*) AS loans,
        sum(scheduled) AS scheduled_upb,
        sum(CASE WHEN code <> '01' THEN 0 ELSE greatest(scheduled - b, 0) END) AS prepaid_upb
      FROM p LEFT JOIN v USING (agency_id, loan_seq_no) GROUP BY ALL)
SELECT *, prepaid_upb / scheduled_upb AS smm FROM g
"""


def _amounts(freddie: range, fannie: range) -> str:
    total = lambda at: " + ".join(f"coalesce({dbl(_raw(i))}, 0)" for i in at)
    return f"CASE agency_id WHEN '0' THEN {total(freddie)} ELSE {total(fannie)} END"


LOSS_SEVERITY_BY_YEAR_SQL = f"""
WITH m AS ({LATEST_MONTHS}),
l AS (SELECT * FROM m WHERE code IN ('02', '03', '09', '15')
      QUALIFY row_number() OVER (PARTITION BY agency_id, loan_seq_no ORDER BY month DESC) = 1),
b AS (SELECT l.agency_id, l.loan_seq_no, arg_max(m.cur_actual_upb, m.month) AS upb
      FROM l JOIN m ON m.agency_id = l.agency_id AND m.loan_seq_no = l.loan_seq_no AND m.month <= l.month
      WHERE m.cur_actual_upb > 0 GROUP BY ALL),
d AS (SELECT l.agency_id, report_period_year, upb, {_amounts(range(16, 17), range(17, 22))} AS c,
        {_amounts(range(13, 16), range(22, 26))} AS r, upb IS NOT NULL AND net_sale_proceeds IS NOT NULL AS priced
      FROM l LEFT JOIN b USING (agency_id, loan_seq_no)),
g AS (SELECT agency_id, report_period_year, count(*) AS liquidated_loans, count(*) FILTER (WHERE priced) AS priced_loans,
        sum(upb) FILTER (WHERE priced) AS default_upb, sum(c) FILTER (WHERE priced) AS costs,
        sum(r) FILTER (WHERE priced) AS recoveries FROM d GROUP BY ALL)
SELECT *, (default_upb + costs - recoveries) / default_upb AS severity FROM g
"""

DEFERRED_PRINCIPAL_BY_MONTH_SQL = f"""
WITH m AS (SELECT *, CASE agency_id WHEN '0' THEN cur_deferred_upb ELSE {dbl(_raw(26))} END AS deferred,
             CASE agency_id WHEN '0' THEN {_raw(7)} ELSE {_raw(11)} END AS modified FROM ({LATEST_MONTHS})),
g AS (SELECT agency_id, report_period_year, report_period_month, count(*) AS loans,
        count(*) FILTER (WHERE trim(modified) = 'Y') AS modified_loans, count(*) FILTER (WHERE deferred > 0) AS deferred_loans,
        coalesce(sum(deferred) FILTER (WHERE deferred > 0), 0) AS deferred_upb, sum(cur_actual_upb) AS upb FROM m GROUP BY ALL)
SELECT * EXCLUDE upb, CASE WHEN upb <> 0 THEN deferred_upb / upb END AS deferred_share FROM g
"""


def _unusable(feed, numbers: tuple[str, ...], integers: tuple[str, ...], month: str) -> str:
    typed = {**{c: dbl(c) for c in numbers if c in feed.layout}, **{c: integer(c) for c in integers},
             month: year_of(month, feed.month_format)}
    return " UNION ALL ".join(
        f"SELECT '{feed.agency_id}' AS agency_id, '{name}' AS column_name, {name} AS value FROM ({_load(feed)}) "
        f"WHERE {name} IS NOT NULL AND {value} IS NULL" for name, value in typed.items())


_TERMS = ("original_loan_term", "original_cltv", "original_dti", "original_upb", "original_ltv", "original_interest_rate")
_AMOUNTS = ("cur_actual_upb", "cur_deferred_upb", "cur_interest_rate", "net_sale_proceeds", "loan_age")
_ALL_UNUSABLE = " UNION ALL ".join(
    [_unusable(feed, _TERMS, ("credit_score",), "first_payment_date") for feed in (FREDDIE_ORIGINATION, FANNIE_ORIGINATION)]
    + [_unusable(feed, _AMOUNTS, (), "report_period") for feed in (FREDDIE_PERFORMANCE, FANNIE_PERFORMANCE)])
UNUSABLE_VALUE_AUDIT_SQL = f"SELECT agency_id, column_name, value, count(*) AS rows FROM ({_ALL_UNUSABLE}) GROUP BY ALL"

SELLER_RULE_COVERAGE_SQL = rf"""
WITH n AS (SELECT agency_id, raw_seller, count(*) AS loans,
             regexp_replace(upper(strip_accents(nfc_normalize(raw_seller))), '[^\pL\p{{Nd}}]', '', 'g') AS plain
           FROM ({CONTRACT_BASE}) GROUP BY agency_id, raw_seller),
r AS (SELECT *, CASE WHEN regexp_matches(raw_seller, {SELLER}) THEN 0 WHEN starts_with(plain, 'CREDITFONCIER') THEN 1
        WHEN starts_with(plain, 'CASCADEHOME') THEN 2 WHEN starts_with(plain, 'OTHER') THEN 3 END AS rule FROM n)
SELECT agency_id, raw_seller, CASE rule WHEN 0 THEN 'WELLS FARGO' WHEN 1 THEN 'CREDIT FONCIER' WHEN 2 THEN 'CASCADE HOME LENDING'
    WHEN 3 THEN 'OTHER SELLERS' ELSE raw_seller END AS seller_name, rule, loans FROM r
"""


def oracle_queries() -> dict[str, str]:
    """SQL per job name, for the jobs whose result the SQL states exactly."""
    return {
        "avg_rate_by_year": AVG_RATE_BY_YEAR_SQL,
        "avg_rate_by_year_agency": AVG_RATE_BY_YEAR_AGENCY_SQL,
        "rate_by_state_year": RATE_BY_STATE_YEAR_SQL,
        "avg_rate_by_quarter_range": AVG_RATE_BY_QUARTER_RANGE_SQL,
        "rate_series": RATE_SERIES_SQL,
        "seller_share_by_year": SELLER_SHARE_BY_YEAR_SQL,
        "channel_mix_by_year": CHANNEL_MIX_BY_YEAR_SQL,
        "original_upb_by_state_year": ORIGINAL_UPB_BY_STATE_YEAR_SQL,
        "median_credit_score_by_year": MEDIAN_CREDIT_SCORE_BY_YEAR_SQL,
        "median_credit_score": MEDIAN_CREDIT_SCORE_SQL,
        "impute_credit_score": IMPUTE_CREDIT_SCORE_SQL,
        "build_loan_contract": BUILD_LOAN_CONTRACT_SQL,
        "union_origination": BUILD_LOAN_CONTRACT_SQL,
        "read_warehouse_table": BUILD_LOAN_CONTRACT_SQL,
        "unify_freddie_origination": UNIFY_FREDDIE_ORIGINATION_SQL,
        "unify_fannie_origination": UNIFY_FANNIE_ORIGINATION_SQL,
        "project_contract": PROJECT_CONTRACT_SQL,
        "cast_contract": CAST_CONTRACT_SQL,
        "tag_agency": TAG_AGENCY_SQL,
        "recode_channel": RECODE_CHANNEL_SQL,
        "canonical_seller": CANONICAL_SELLER_SQL,
        "origination_year_month": ORIGINATION_YEAR_MONTH_SQL,
        "first_payment_timestamp": FIRST_PAYMENT_TIMESTAMP_SQL,
        "load_freddie_origination": LOAD_FREDDIE_ORIGINATION_SQL,
        "load_fannie_origination": LOAD_FANNIE_ORIGINATION_SQL,
        "load_freddie_performance": LOAD_FREDDIE_PERFORMANCE_SQL,
        "load_fannie_performance": LOAD_FANNIE_PERFORMANCE_SQL,
        "scan_delimited": SCAN_DELIMITED_SQL,
        "conform_loan_contract": CONFORM_LOAN_CONTRACT_SQL,
        "conform_monthly_performance": CONFORM_MONTHLY_PERFORMANCE_SQL,
        "conform_msa_mapping": CONFORM_MSA_MAPPING_SQL,
        "build_loan_performance": BUILD_LOAN_PERFORMANCE_SQL,
        "union_performance": BUILD_LOAN_PERFORMANCE_SQL,
        "write_jdbc_overwrite": BUILD_LOAN_PERFORMANCE_SQL,
        "write_partitioned_performance": BUILD_LOAN_PERFORMANCE_SQL,
        "project_performance": PROJECT_PERFORMANCE_SQL,
        "cast_performance": CAST_PERFORMANCE_SQL,
        "freddie_report_period": FREDDIE_REPORT_PERIOD_SQL,
        "fannie_report_period": FANNIE_REPORT_PERIOD_SQL,
        "outstanding_balance_by_month": OUTSTANDING_BALANCE_BY_MONTH_SQL,
        "delinquency_rate_by_month": DELINQUENCY_RATE_BY_MONTH_SQL,
        "servicer_balance_by_month": SERVICER_BALANCE_BY_MONTH_SQL,
        "terminated_loans_by_year": TERMINATED_LOANS_BY_YEAR_SQL,
        "latest_loan_status": LATEST_LOAN_STATUS_SQL,
        "stream_latest_loan_status": LATEST_LOAN_STATUS_SQL,
        "loan_history_summary": LOAN_HISTORY_SUMMARY_SQL,
        "loan_maturity": LOAN_MATURITY_SQL,
        "loan_month_enriched": LOAN_MONTH_ENRICHED_SQL,
        "vintage_termination_rates": VINTAGE_TERMINATION_RATES_SQL,
        "delinquency_by_metro": DELINQUENCY_BY_METRO_SQL,
        "msa_enriched_contracts": MSA_ENRICHED_CONTRACTS_SQL,
        "bind_layout": BIND_LAYOUT_SQL,
        "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES_SQL,
        "stream_quarantine_lines": QUARANTINE_MALFORMED_LINES_SQL,
        "release_inventory": RELEASE_INVENTORY_SQL,
        "scan_quarter_range": SCAN_QUARTER_RANGE_SQL,
        "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
        "duplicate_month_audit": DUPLICATE_MONTH_AUDIT_SQL,
        "orphan_loan_audit": ORPHAN_LOAN_AUDIT_SQL,
        "write_declared_table": WRITE_DECLARED_TABLE_SQL,
        "publish_declared_tables": PUBLISH_DECLARED_TABLES_SQL,
        "loan_age_delinquency_curve": LOAN_AGE_DELINQUENCY_CURVE_SQL,
        "servicer_transfer_audit": SERVICER_TRANSFER_AUDIT_SQL,
        "delinquency_roll_rates": DELINQUENCY_ROLL_RATES_SQL,
        "vintage_prepayment_speed": VINTAGE_PREPAYMENT_SPEED_SQL,
        "loss_severity_by_year": LOSS_SEVERITY_BY_YEAR_SQL,
        "deferred_principal_by_month": DEFERRED_PRINCIPAL_BY_MONTH_SQL,
        "unusable_value_audit": UNUSABLE_VALUE_AUDIT_SQL,
        "seller_rule_coverage": SELLER_RULE_COVERAGE_SQL,
    }
