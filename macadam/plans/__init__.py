"""Load plans: the multi-step jobs that write the bronze, silver and gold layers."""
