"""Tables, topics and counter stores that the jobs read and write."""
