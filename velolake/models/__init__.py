"""Statistical models of demand, trips, stations and batteries, trained and applied on the cluster."""
