"""The jobs: snapshot, lending and collection feeds, catalogue, monitoring, telemetry, exports."""
