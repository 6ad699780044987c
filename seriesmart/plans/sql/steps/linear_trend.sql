SELECT series, period, trend_level FROM $scenario_components
