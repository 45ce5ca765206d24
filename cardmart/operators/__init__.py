"""The mart's operators: functions from DataFrames to DataFrames."""
