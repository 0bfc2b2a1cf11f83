SELECT itemid, clock, value, ns FROM history
