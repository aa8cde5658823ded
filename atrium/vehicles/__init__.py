"""Pipeline that turns plates read at the gates into a fact table of vehicles and their catalogue prices."""
