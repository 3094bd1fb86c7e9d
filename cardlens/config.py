"""Default segmentation settings: spending groups, model features, weights and segment rules.

Everything here is plain data. Operators take a :class:`SegmentationConfig` so that a team can
swap code lists, weights or naming rules without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Merchant category -> exact merchant category codes (MCC). Exact codes, no ranges; the lists
# do not overlap.
CATEGORY_MCC: dict[str, tuple[int, ...]] = {
    "auto": (5541, 5542, 7513, 7531, 5599),
    "cosmetic": (5999, 7298, 5945, 5977),
    "fashion": (5651, 5699, 5691),
    "beauty_salons": (7230,),
    "construction": (5311, 5310, 5122, 5712, 5200, 5211, 5722, 5732, 5734),
    "book_and_sports": (5941, 5942),
    "tax_payment": (9311,),
    "travel": (3000, 3010, 3050, 3500, 7011),
}

# Transaction-type group -> exact, case-sensitive transaction_type code.
TYPE_CODES: dict[str, str] = {
    "incoming_transfer": "P2P_IN",
    "outgoing_transfer": "P2P_OUT",
    "ecom": "ECOM",
    "pos": "POS",
    "cash_withdrawal": "ATM_WITHDRAWAL",
    "salary": "SALARY",
}

# Foreign currencies counted by unique_currencies (KZT, the home currency, is not listed).
FOREIGN_CURRENCIES: tuple[str, ...] = (
    "TRY", "CNY", "AED", "AMD", "BYN", "KGS", "UZS", "USD", "GEL", "EUR",
)

HOME_COUNTRY = "KAZ"

# Weights of the 18 model features, in model-feature order: the 14 spending ratios (8
# categories, then 6 types), then the four card-level features.
FEATURE_WEIGHTS: dict[str, float] = {
    "auto_spending_ratio": 3.0,
    "cosmetic_spending_ratio": 2.0,
    "fashion_spending_ratio": 2.0,
    "beauty_salons_spending_ratio": 2.0,
    "construction_spending_ratio": 2.5,
    "book_and_sports_spending_ratio": 2.0,
    "tax_payment_spending_ratio": 1.5,
    "travel_spending_ratio": 2.0,
    "incoming_transfer_spending_ratio": 2.0,
    "outgoing_transfer_spending_ratio": 2.0,
    "ecom_spending_ratio": 2.5,
    "pos_spending_ratio": 2.0,
    "cash_withdrawal_spending_ratio": 2.5,
    "salary_spending_ratio": 1.5,
    "has_foreign_txn": 1.5,
    "unique_currencies": 2.5,
    "transaction_count": 2.0,
    "total_amount": 2.0,
}

GROUPS: tuple[str, ...] = tuple(CATEGORY_MCC) + tuple(TYPE_CODES)

MODEL_FEATURES: tuple[str, ...] = tuple(FEATURE_WEIGHTS)

# Features summarised per cluster in the profile table, in output order.
PROFILE_FEATURES: tuple[str, ...] = (
    "total_amount", "transaction_count", "unique_merchants", "unique_cities",
    "weekend_ratio", "avg_hour", "has_foreign_txn", "unique_currencies",
) + tuple(f"{g}_spending_ratio" for g in GROUPS)

# Activity tiers on a card's clean transaction count; bins are closed on the right:
# Low (.., 10], Medium (10, 50], High (50, 200], VeryHigh above 200.
TIER_EDGES: tuple[int, int, int] = (10, 50, 200)
TIER_NAMES: tuple[str, str, str, str] = ("Low", "Medium", "High", "VeryHigh")

# Segment naming rules, tried in order; the first whose condition holds names the cluster.
# Inputs are unrounded cluster means: amt = total_amount in millions, cnt = transaction_count,
# cur = unique_currencies, frn = has_foreign_txn, cash / ecom / pos = spending ratios of
# cash_withdrawal / ecom / pos, shop = cosmetic + fashion + beauty_salons spending ratios.
# The last rule names the cluster by its id.
LABEL_RULES: tuple[tuple[str, str], ...] = (
    ("amt BETWEEN 80 AND 120 AND cnt BETWEEN 3000 AND 4000 AND cur < 0.1 AND cash > 0.8",
     "Thrifty local users"),
    ("amt BETWEEN 100 AND 140 AND cnt BETWEEN 4500 AND 5500 AND cur >= 1.5 AND frn >= 0.9",
     "Active premium users"),
    ("amt BETWEEN 160 AND 220 AND cnt >= 10000 AND cur < 0.5 AND pos > 0.6",
     "Steady local buyers"),
    ("amt BETWEEN 170 AND 220 AND cnt BETWEEN 8000 AND 11000 AND cur >= 4 AND frn >= 0.9"
     " AND ecom > 0.3",
     "Global travellers"),
    ("amt <= 10 AND cnt <= 300 AND cur = 0 AND frn = 0",
     "Passive local users"),
    ("amt BETWEEN 60 AND 100 AND cnt BETWEEN 2000 AND 3000 AND cur < 0.1 AND frn < 0.05"
     " AND ecom < 0.05 AND pos < 0.1",
     "Dormant local users"),
    ("amt BETWEEN 20 AND 35 AND cnt BETWEEN 1200 AND 1700 AND cur BETWEEN 0.3 AND 0.7"
     " AND frn BETWEEN 0.3 AND 0.5 AND ecom > 0.6",
     "Active motorists"),
    ("amt BETWEEN 120 AND 150 AND cnt BETWEEN 6500 AND 8000 AND cur BETWEEN 1.0 AND 2.0"
     " AND frn BETWEEN 0.4 AND 0.6",
     "Elite shopaholics"),
    ("amt BETWEEN 65 AND 90 AND cnt BETWEEN 3500 AND 4000 AND cur < 0.1 AND frn < 0.05"
     " AND pos BETWEEN 0.3 AND 0.4 AND shop > 0.04",
     "Steady local shopaholics"),
    ("amt >= 200 AND cnt >= 7000 AND cur BETWEEN 0.4 AND 1.0 AND frn BETWEEN 0.3 AND 0.4"
     " AND pos > 0.5",
     "Elite global travellers"),
    ("cur >= 3 AND frn >= 0.5", "Global travellers"),
    ("amt >= 200 AND cur >= 1", "Elite global travellers"),
    ("cash > 0.7", "Thrifty local users"),
    ("ecom > 0.5", "Active motorists"),
    ("cnt < 500", "Passive local users"),
    ("amt < 30", "Dormant local users"),
)

# One sentence per segment name; any other name (the "Cluster <id>" fallback) gets
# DEFAULT_DESCRIPTION.
SEGMENT_DESCRIPTIONS: dict[str, str] = {
    "Thrifty local users":
        "Spend mostly through cash withdrawals and rarely pay abroad or in foreign currencies.",
    "Active premium users":
        "Large amounts and many transactions, often abroad and in several currencies.",
    "Steady local buyers":
        "Very heavy card use at points of sale with large amounts and few foreign currencies.",
    "Global travellers":
        "Pay in many currencies, almost always abroad, and are active online.",
    "Passive local users":
        "Small amounts and few transactions, all within the home country.",
    "Dormant local users":
        "Low activity and low shares in every spending category.",
    "Active motorists":
        "A high share of online spending with medium amounts, partly abroad.",
    "Elite shopaholics":
        "Several currencies and medium amounts, often paying abroad.",
    "Steady local shopaholics":
        "Medium amounts with high point-of-sale and shopping shares, local only.",
    "Elite global travellers":
        "Very large amounts, partly abroad, with heavy point-of-sale use.",
}
DEFAULT_DESCRIPTION = "No description"


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings of a segmentation run; the defaults are the bank's standard job."""

    categories: dict[str, tuple[int, ...]] = field(default_factory=lambda: dict(CATEGORY_MCC))
    types: dict[str, str] = field(default_factory=lambda: dict(TYPE_CODES))
    currencies: tuple[str, ...] = FOREIGN_CURRENCIES
    home_country: str = HOME_COUNTRY
    weights: dict[str, float] = field(default_factory=lambda: dict(FEATURE_WEIGHTS))
    label_rules: tuple[tuple[str, str], ...] = LABEL_RULES
    descriptions: dict[str, str] = field(default_factory=lambda: dict(SEGMENT_DESCRIPTIONS))
    default_description: str = DEFAULT_DESCRIPTION
    card_cap: int | None = 25_000
    clip_quantiles: tuple[float, float] = (0.01, 0.99)
    k_values: tuple[int, ...] = tuple(range(2, 11))
    sweep_restarts: int = 5
    sweep_max_iter: int = 100
    final_restarts: int = 10
    final_max_iter: int = 300
    silhouette_threshold: int = 5_000
    silhouette_sample: int = 3_000
    seed: int = 42

    @property
    def groups(self) -> tuple[str, ...]:
        return tuple(self.categories) + tuple(self.types)

    @property
    def model_features(self) -> tuple[str, ...]:
        return tuple(self.weights)


DEFAULT_CONFIG = SegmentationConfig()
