SELECT Facility_ID AS FacilityKey, Well_Name AS SiteName, Corp_ID AS LocationID, Latitude, Longitude,
       Priority_Level AS PriorityLevel, Grouper, NULL::DOUBLE AS JobTime, Description AS Reason,
       NULL::VARCHAR AS Supporting_info, Priority AS PriorityType,
       Clean_Average_Gas - Yesterday_Gas_Production AS DefermentGas, Assigned_To AS Person_assigned,
       NULL::INT AS Job_Rank, Calc_Date AS CalcDate
FROM {{detail_table}}
