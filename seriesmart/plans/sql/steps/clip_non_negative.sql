SELECT series, period, trend_level + seasonal + shocks AS level, value FROM $scenario_components
