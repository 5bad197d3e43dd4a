"""Fleet analytics for cumulative electricity meters on Spark.

Raw meter telemetry becomes bronze, silver and gold tables, in batch or with
Structured Streaming; each meter's hourly series is repaired and capped; a
seasonal ARIMA model per meter is fitted, selected and versioned; 72-hour
forecasts with prediction intervals are produced, scored and tested for
drift; and forecast-service request logs are monitored.
"""
