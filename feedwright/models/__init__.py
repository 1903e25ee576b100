"""Models trained on CRM history to score customers or appointments."""
