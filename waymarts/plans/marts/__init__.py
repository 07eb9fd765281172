"""The user, zone and friend marts, and the daily refresh that publishes them."""
