SELECT fetch_id, code, series FROM api_payloads JOIN series_catalogue USING (code)
