"""The Bronze, Silver and Gold layers, the dashboard queries and the jobs."""
