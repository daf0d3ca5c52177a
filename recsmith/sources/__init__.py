"""Reading raw CSV drops and lake tables; writing lake, model, report and serving tables."""
