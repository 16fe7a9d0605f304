"""Jobs that track order and customer changes: replicas, slowly changing dimensions and change feeds."""
