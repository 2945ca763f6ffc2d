"""Descriptions of the four agency feeds and of the declared warehouse tables.

Every feed is described as data (layout, month format, agency id, file-name
rule) so that one pipeline serves all of them instead of one copy per agency.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

FREDDIE = "freddie"
FANNIE = "fannie"

# Agency ids as published in every unified table: text, not numbers.
AGENCY_IDS = {FREDDIE: "0", FANNIE: "1"}

ORIGINATION = "origination"
PERFORMANCE = "performance"

# Freddie origination layout, 26 pipe-separated fields, by position from 0.
FREDDIE_ORIGINATION_LAYOUT = (
    "credit_score", "first_payment_date", "first_time_homebuyer_flag", "maturity_date", "msa",
    "mip", "num_of_units", "occupancy_status", "original_cltv", "original_dti", "original_upb",
    "original_ltv", "original_interest_rate", "channel", "prepayment_penalty_flag", "product_type",
    "property_state", "property_type", "postal_code", "loan_seq_no", "loan_purpose",
    "original_loan_term", "number_of_borrowers", "seller_name", "servicer_name",
    "super_conforming_flag",
)

# Freddie monthly performance layout, 26 fields.
FREDDIE_PERFORMANCE_LAYOUT = (
    "loan_seq_no", "report_period", "cur_actual_upb", "cur_delinquency", "loan_age",
    "mon_to_maturity", "repurchase", "modification", "zero_balance_code", "zero_balance_date",
    "cur_interest_rate", "cur_deferred_upb", "ddlpi", "mi_recoveries", "net_sale_proceeds",
    "non_mi_recoveries", "expenses", "legal_costs", "maintain_costs", "tax_insurance",
    "miscellaneous_expenses", "actual_loss", "modification_cost", "step_modification",
    "deferred_payment_modification", "estimated_ltv",
)

# Fannie acquisition (origination) layout, 25 fields.
FANNIE_ORIGINATION_LAYOUT = (
    "loan_seq_no", "channel", "seller_name", "original_interest_rate", "original_upb",
    "original_loan_term", "origination_date", "first_payment_date", "original_ltv",
    "original_cltv", "number_of_borrowers", "original_dti", "credit_score",
    "first_time_homebuyer_flag", "loan_purpose", "property_type", "number_of_units",
    "occupancy_status", "property_state", "postal_code", "mip", "product_type",
    "co_borrower_credit_score", "mortgage_insurance_type", "relocation_mortgage_indicator",
)

# Fannie monthly performance layout, 31 fields (spellings as the agency files use them).
FANNIE_PERFORMANCE_LAYOUT = (
    "loan_seq_no", "report_period", "servicer_name", "cur_interest_rate", "cur_actual_upb",
    "loan_age", "mon_to_maturity", "adjusted_mon_to_maturity", "maturity_date", "msa",
    "cur_delinquency", "modification", "zero_balance_code", "zero_balance_date",
    "last_paid_installment_date", "foreclosure_date", "disposition_date", "foreclosure_costs",
    "property_preservation_repair_costs", "asset_recovery_costs", "miscellaneous_expenses",
    "associated_taxes", "net_sale_proceeds", "credit_enhancement_proceeds",
    "repurchase_make_whole_proceeds", "other_foreclousure_proceeds", "non_interest_bearing_upb",
    "principal_forgiveness_amount", "repurchase_make_whole_proceeds_flag",
    "foreclousure_principle_write_off_amount", "servicing_activity_indicator",
)

# Month formats of the two agencies.
YYYYMM = "yyyyMM"
MM_SLASH_YYYY = "MM/yyyy"


@dataclass(frozen=True)
class Feed:
    """One raw feed: which table or files hold it and how its lines are laid out."""

    table: str
    agency: str
    kind: str
    layout: tuple[str, ...]
    month_format: str
    file_start: str  # what comes before the release in file names
    file_pattern: str
    release_pattern: str
    release_order: str  # "qy" when the quarter comes before the year in file names

    @property
    def agency_id(self) -> str:
        return AGENCY_IDS[self.agency]

    @property
    def width(self) -> int:
        return len(self.layout)

    def index(self, field: str) -> int:
        return self.layout.index(field)


FREDDIE_ORIGINATION = Feed(
    table="freddie_orig_lines", agency=FREDDIE, kind=ORIGINATION,
    layout=FREDDIE_ORIGINATION_LAYOUT, month_format=YYYYMM,
    file_start="historical_data1_Q", file_pattern=r"historical_data1_Q[1-4]\d{4}(_r2)?\.txt",
    release_pattern=r"Q([1-4])(\d{4})", release_order="qy",
)
FREDDIE_PERFORMANCE = Feed(
    table="freddie_perf_lines", agency=FREDDIE, kind=PERFORMANCE,
    layout=FREDDIE_PERFORMANCE_LAYOUT, month_format=YYYYMM,
    file_start="historical_data1_time_Q", file_pattern=r"historical_data1_time_Q[1-4]\d{4}(_r2)?\.txt",
    release_pattern=r"Q([1-4])(\d{4})", release_order="qy",
)
FANNIE_ORIGINATION = Feed(
    table="fannie_acq_lines", agency=FANNIE, kind=ORIGINATION,
    layout=FANNIE_ORIGINATION_LAYOUT, month_format=MM_SLASH_YYYY,
    file_start="Acquisition_", file_pattern=r"Acquisition_\d{4}Q[1-4](_r2)?\.txt",
    release_pattern=r"(\d{4})Q([1-4])", release_order="yq",
)
FANNIE_PERFORMANCE = Feed(
    table="fannie_perf_lines", agency=FANNIE, kind=PERFORMANCE,
    layout=FANNIE_PERFORMANCE_LAYOUT, month_format=MM_SLASH_YYYY,
    file_start="Performance_", file_pattern=r"Performance_\d{4}Q[1-4](_r2)?\.txt",
    release_pattern=r"(\d{4})Q([1-4])", release_order="yq",
)

ALL_FEEDS = (FREDDIE_ORIGINATION, FREDDIE_PERFORMANCE, FANNIE_ORIGINATION, FANNIE_PERFORMANCE)
ORIGINATION_FEEDS = (FREDDIE_ORIGINATION, FANNIE_ORIGINATION)
PERFORMANCE_FEEDS = (FREDDIE_PERFORMANCE, FANNIE_PERFORMANCE)

# The 15 origination columns both agencies share, in published order.
CONTRACT_TEXT_COLUMNS = (
    "loan_seq_no", "agency_id", "credit_score", "first_payment_date", "first_time_homebuyer_flag",
    "original_loan_term", "original_cltv", "original_dti", "original_upb", "original_ltv",
    "original_interest_rate", "channel", "property_state", "loan_purpose", "seller_name",
)
CONTRACT_DOUBLE_COLUMNS = (
    "original_loan_term", "original_cltv", "original_dti", "original_upb", "original_ltv",
    "original_interest_rate",
)

# The 12 performance columns both agencies share, in published order.
PERFORMANCE_TEXT_COLUMNS = (
    "loan_seq_no", "agency_id", "report_period", "cur_actual_upb", "cur_deferred_upb",
    "cur_delinquency", "cur_interest_rate", "zero_balance_code", "zero_balance_date",
    "mon_to_maturity", "net_sale_proceeds", "loan_age",
)
PERFORMANCE_DOUBLE_COLUMNS = (
    "cur_actual_upb", "cur_deferred_upb", "cur_interest_rate", "net_sale_proceeds", "loan_age",
)

LOAN_CONTRACT_SCHEMA = T.StructType([
    T.StructField("loan_seq_no", T.StringType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("first_payment_date", T.StringType()),
    T.StructField("first_time_homebuyer_flag", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in CONTRACT_DOUBLE_COLUMNS],
    T.StructField("channel", T.StringType()),
    T.StructField("property_state", T.StringType()),
    T.StructField("loan_purpose", T.StringType()),
    T.StructField("seller_name", T.StringType()),
    T.StructField("originate_year", T.IntegerType()),
    T.StructField("originate_month", T.IntegerType()),
    T.StructField("first_payment_date_formatted", T.TimestampType()),
])

LOAN_PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("loan_seq_no", T.StringType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("report_period", T.StringType()),
    T.StructField("cur_actual_upb", T.DoubleType()),
    T.StructField("cur_deferred_upb", T.DoubleType()),
    T.StructField("cur_delinquency", T.StringType()),
    T.StructField("cur_interest_rate", T.DoubleType()),
    T.StructField("zero_balance_code", T.StringType()),
    T.StructField("zero_balance_date", T.StringType()),
    T.StructField("mon_to_maturity", T.StringType()),
    T.StructField("net_sale_proceeds", T.DoubleType()),
    T.StructField("loan_age", T.DoubleType()),
    T.StructField("report_period_year", T.IntegerType()),
    T.StructField("report_period_month", T.IntegerType()),
])

RATE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("originate_year", T.IntegerType()),
    T.StructField("avg_interest_rate", T.DoubleType()),
    T.StructField("loan_count", T.LongType()),
])

# Numeric columns the warehouse declares without precision are stored with this type.
WAREHOUSE_DECIMAL = T.DecimalType(18, 6)

# The published yearly summary table, with its declared decimal types.
RATE_SUMMARY_DECLARED = T.StructType([
    T.StructField("originate_year", T.IntegerType()),
    T.StructField("avg_interest_rate", WAREHOUSE_DECIMAL),
    T.StructField("loan_count", WAREHOUSE_DECIMAL),
])

# Declared warehouse tables: name -> ordered (column, type) pairs.
DECLARED_LOAN_CONTRACT = (
    ("loan_seq_no", "string"), ("agency_id", "string"), ("first_payment_date", "date"),
    ("first_time_homebuyer_flag", "string"), ("mip", "decimal"), ("original_loan_term", "decimal"),
    ("original_cltv", "decimal"), ("original_dti", "decimal"), ("original_upb", "decimal"),
    ("original_ltv", "decimal"), ("original_interest_rate", "decimal"), ("channel", "string"),
    ("product_type", "string"), ("loan_purpose", "string"),
)

DECLARED_MONTHLY_PERFORMANCE = (
    ("loan_seq_no", "string"), ("report_period", "date"), ("servicer_name", "string"),
    ("cur_interest_rate", "decimal"), ("cur_actual_upb", "decimal"), ("loan_age", "int"),
    ("mon_to_maturity", "int"), ("adjusted_mon_to_maturity", "int"), ("maturity_date", "date"),
    ("msa", "string"), ("cur_delinquency", "string"), ("modification", "string"),
    ("zero_balance_code", "string"), ("zero_balance_date", "date"),
    ("last_paid_installment_date", "date"), ("foreclosure_date", "date"),
    ("disposition_date", "date"), ("foreclosure_costs", "decimal"),
    ("property_preservation_repair_costs", "decimal"), ("asset_recovery_costs", "decimal"),
    ("miscellaneous_expenses", "decimal"), ("associated_taxes", "decimal"),
    ("net_sale_proceeds", "decimal"), ("credit_enhancement_proceeds", "decimal"),
    ("repurchase_make_whole_proceeds", "decimal"), ("other_foreclousure_proceeds", "decimal"),
    ("non_interest_bearing_upb", "decimal"), ("principal_forgiveness_amount", "decimal"),
    ("repurchase_make_whole_proceeds_flag", "string"),
    ("foreclousure_principle_write_off_amount", "decimal"),
    ("servicing_activity_indicator", "string"),
)

DECLARED_MSA_MAPPING = (
    ("cbsa_code", "int"), ("msad_code", "int"), ("csa_code", "int"), ("cbsa_name", "string"),
    ("msa_type", "string"), ("msad_name", "string"), ("state", "string"), ("state_fips", "int"),
    ("county_fips", "int"), ("county_type", "string"), ("state_abbreviation", "string"),
)

# Column names of the raw metro-area lookup as received.
MSA_LOOKUP_COLUMNS = tuple(name for name, _ in DECLARED_MSA_MAPPING)


def declared_struct(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    """StructType for a declared table; 'decimal' means the warehouse decimal."""
    kinds = {
        "string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(),
        "decimal": WAREHOUSE_DECIMAL,
    }
    return T.StructType([T.StructField(name, kinds[kind]) for name, kind in columns])
