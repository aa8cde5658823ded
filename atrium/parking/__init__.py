"""Traffic, visit and visitor analytics derived from parking gate reads."""
