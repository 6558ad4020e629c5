"""Jobs that modify a warehouse. Each job publishes its tables atomically."""
