"""Names and constants of the exchange-rate feeds."""

from __future__ import annotations

#: Series key of every plan: one market is one independent set of feeds.
MARKET = "market"
KEYS = (MARKET,)

#: Raw tables, by landing source folder.
RAW_TABLES = {
    "bcra_tipo_cambio": "raw_bcra_tipo_cambio",
    "dolarapi": "raw_dolarapi_cotizaciones",
    "banxico": "raw_banxico_series",
    "bcra_variables": "raw_bcra_variables",
}

#: File-name stem of each source's landing files: <stem>_<yyyyMMdd_HHmmss>.json
FILE_STEMS = {
    "bcra_tipo_cambio": "tipo_cambio",
    "dolarapi": "cotizaciones",
    "banxico": "tipo_cambio",
    "bcra_variables": "variables",
}

#: Short feed label of each staged source.
FEEDS = {"bcra_tipo_cambio": "bcra", "dolarapi": "dolarapi", "banxico": "banxico"}

#: Published names of the staging views and mart tables.
STG_BCRA = "stg_bcra_tipo_cambio"
STG_DOLARAPI = "stg_dolarapi_cotizaciones"
STG_BANXICO = "stg_banxico_series"
FX_DAILY_RATES = "fx_daily_rates"
FX_SPREADS = "fx_spreads"
#: Name under which the latest observations are kept between refreshes.
LATEST_OBSERVATIONS = "fx_latest_observations"

#: DolarAPI quote types (casas) accepted in staging, in the feed's order.
CASAS = ("oficial", "blue", "bolsa", "contadoconliqui", "mayorista", "cripto", "tarjeta")

#: Banxico series accepted in staging: the FIX rate and the 48-hour interbank rate.
FIX_SERIES = "SF60653"
INTERBANK_SERIES = "SF46410"
BANXICO_SERIES = (FIX_SERIES, INTERBANK_SERIES)

#: Source tag of the BCRA official retail rate.
BCRA_FUENTE = "bcra_oficial_minorista"

#: The official retail rate in the catalog of variables.
RETAIL_RATE = 4

#: Local zones and wall-clock hours at which each feed's days are stamped.
BCRA_TZ, BCRA_HOUR = "America/Argentina/Buenos_Aires", 18
BANXICO_TZ, BANXICO_HOUR = "America/Mexico_City", 0

#: Days a value may be carried forward.
FILL_LIMIT = 3

#: Width of the anomaly band, in sample standard deviations.
SIGMA_K = 2.0
