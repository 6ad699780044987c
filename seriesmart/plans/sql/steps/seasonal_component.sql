SELECT series, period, seasonal FROM $scenario_components
