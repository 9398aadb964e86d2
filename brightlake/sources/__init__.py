"""Sources and sinks: the clickstream topic, landed provider files and the lake."""
