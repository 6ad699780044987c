SELECT series_id, disruption_risk_weight FROM $dim_series
