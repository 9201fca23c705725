1000 * (1 - (temperature + 288.9414e0) * pow(temperature - 3.9863e0, 2)
            / nullif(508929.2e0 * (temperature + 68.12963e0), 0))
