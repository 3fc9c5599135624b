"""Default rule sets and parameters of the marketing marts.

These are configuration: callers may pass their own lists. Patterns are SQL
``LIKE`` patterns (``%`` any text, ``_`` any one character), tried in order;
the first match assigns its label.
"""

from __future__ import annotations

# Label for anything no rule matches ("the rest").
FALLBACK_LABEL = "Остальное"

# Traffic channel of a web-analytics ``source / medium`` key, in rule order.
# The second "% / cpm" rule can never fire; it is kept so the order is exactly as configured.
TRAFFIC_CHANNEL_RULES: list[tuple[str, str]] = [
    ("yandex / cpc", "Яндекс.Директ"),
    ("google / cpc", "Google Ads"),
    ("yamarket / teaser_cpc", "Яндекс.Маркет"),
    ("flocktory%", "Flocktory"),
    ("% / offsite", "Официальный сайт"),
    ("(direct) / (none)", "Прямые заходы"),
    ("advcake / cpa", "Advcake"),
    ("addigital_network / cpc", "Addigital"),
    ("mytarget / cpc", "myTarget"),
    ("sendpulse / push", "Push / SendPulse"),
    ("share_basket / link", "Share Basket"),
    ("nadavi / teaser_cpc", "Nadavi"),
    ("sendpulse / webpush", "SendPulse"),
    ("vk / (not set)", "Вконтакте"),
    ("google / organic", "Органика Google"),
    ("yandex / organic", "Органика Яндекс"),
    ("yandex.% / organic", "Органика Яндекс"),
    ("yandex.% / referral", "Органика Яндекс"),
    ("turbo_turbo / (not set)", "Турбо"),
    ("% / cpm", "CPM"),
    ("% / email", "Email"),
    ("% / cpc", "CPC"),
    ("% / cpa", "CPA"),
    ("% / cpm", "CPM"),
    ("% / referral", "Referral"),
    ("% / organic", "Органика"),
    ("% / teaser_cpc", "Teaser_cpc"),
    ("% / (not set)", "Not set"),
    ("yandex_products / teaser_organic", "Yandex.Products"),
]

# Coupon-partner channel label.
COUPON_PARTNER = "Get4Click"

# Patterns on the lower-cased coupon code that mark the coupon partner.
# The last two end in a Cyrillic "с" (U+0441), as such codes are typed in practice.
COUPON_PARTNER_PATTERNS: list[str] = ["%gfc%", "%g4c%", "%get4%", "%g4с%", "%gfс%"]

# Order attribution by ``source / medium``, tried after the coupon rules, in rule order.
ORDER_SOURCE_RULES: list[tuple[str, str]] = [
    ("%addigital%", "Addigital"),
    ("google / cpc", "Google Ads"),
    ("yandex / cpc", "Яндекс.Директ"),
    ("yamarket / teaser_cpc", "Яндекс.Маркет"),
    ("advcake / cpa", "Advcake"),
    ("% / cpa", "CPA"),
    ("% / organic", "Органика"),
    ("gr / email", "Рассылка"),
    ("mytarget / cpc", "Таргетированная"),
    ("flocktory / %", "Флоктори"),
    ("cl-base / email", "Email"),
]

# Channel labels of the three ad-platform spend feeds, by feed number.
SPEND_FEED_CHANNELS: dict[int, str] = {0: "Яндекс.Директ", 1: "Google Ads", 2: "Яндекс.Маркет"}

# Affiliate network paid by monthly commission.
COMMISSION_CHANNEL = "Advcake"

# Per-session traffic partner: matching pattern on ``source / medium`` and price per session.
PER_CLICK_CHANNEL = "Addigital"
PER_CLICK_PATTERN = "%addigital%"
PER_CLICK_PRICE = "5.00"

# Revenue share of the coupon partner, in percent, and per-store-group exceptions.
COUPON_PARTNER_RATE = 4
COUPON_PARTNER_RATE_OVERRIDES: dict[str, int] = {"Kormix": 6}

# Order statuses that carry no revenue.
EXCLUDED_STATUSES = ("canceled", "closed")

# Store group that collects test and closed stores, and the project left out of attribution.
EXCLUDED_STORE_GROUP = "Other"
EXCLUDED_PROJECT = "luxe"

# Earliest order day of the marketing mart.
MIN_ORDER_DATE = "2020-01-01"

# Ledger business day: order and movement timestamps shift by this many hours.
LEDGER_OFFSET_HOURS = 3
