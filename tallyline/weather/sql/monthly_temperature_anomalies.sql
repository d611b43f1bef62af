SELECT *, mean_temp - normal_temp AS anomaly FROM station_months
