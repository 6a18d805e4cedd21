"""Generic DataFrame -> DataFrame operators over (entity, time) panels."""
