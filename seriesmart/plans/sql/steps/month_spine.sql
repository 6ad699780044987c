SELECT series, t, period FROM $scenario_components
