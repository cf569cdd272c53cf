"""Read, write, monitor and apply the change data capture (CDC) feed."""
