"""End-to-end jobs: ingestion into stores, submissions, dashboards, reminders,
imports, onboarding, tracker exchange, exports and chat answers."""
