"""Statistical models of the telemetry: levels, delays, fault clusters, risks and forecasts.

Every pass over the data runs in Spark. Only fixed-size summaries are collected to the driver.
"""
