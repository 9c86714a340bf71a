"""Jobs that resolve seek requests and report consumer lag and health."""
