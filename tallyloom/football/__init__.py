"""Football analysis over event logs, match sheets and a player register."""
