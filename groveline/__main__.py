from groveline.cli import main

main()
