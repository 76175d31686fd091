"""Table models: operating periods, the vehicle-event fact, vehicles and the distance mart."""
