"""Running operators as restartable streaming queries with durable outputs."""
