"""Log profiling and forecasting jobs for reader and storage capacity planning."""
