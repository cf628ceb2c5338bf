"""DuckDB SQL equivalents of the :mod:`fraudlens.plans.training` queries with exact results."""

from fraudlens.plans.common_sql import FEATURES, HISTORY

TRAINING_ROWS = f"""
WITH {HISTORY}
SELECT {FEATURES}, is_fraude, [{FEATURES}] AS features FROM usable
"""

USABLE_ROW_COUNTS = f"""
WITH {HISTORY}
SELECT count(*) AS usable_rows, count(*) FILTER (is_fraude = 1) AS frauds,
    count(*) FILTER (is_fraude = 0) AS legitimate
FROM usable
"""
